"""Jobs and reports exposed as functions of ``(spark, sf_dir)``, where ``sf_dir`` contains the input tables.

Jobs that write output create a new workspace under ``spark.checkpoint.dir`` and log its location.
Each ``*_sql`` module provides DuckDB reference queries that the tests compare with the matching Spark module.
"""
