"""Readers for Parquet tables, dBASE III files, shop exports, sheets and published feeds."""
