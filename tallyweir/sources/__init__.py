"""Readers for input tables, folders of files, workbooks, CSV documents and JSON pages."""
