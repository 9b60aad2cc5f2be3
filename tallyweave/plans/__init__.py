"""Whole jobs (entry points taking input and output paths) and table-level queries.

Every table-level query takes ``(spark, tables_dir)``, reads the named Parquet tables of that
folder and returns a DataFrame; jobs also write their outputs.
"""
