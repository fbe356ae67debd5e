"""Readers for Parquet tables, the billing database, control workbooks and report folders."""
