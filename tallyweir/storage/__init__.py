"""Storage layer for job output: Parquet tables, the ledger, named CSV files and scratch data."""
