"""Readers: staged exports, CSV files, XLSX workbooks and database keys."""
