"""Whole jobs over folders of Parquet tables, one module per family of queries."""
