"""Readers and writers: raw text lines, catalog CSV, block ratings, review TSV, zip archives, Parquet, JDBC."""
