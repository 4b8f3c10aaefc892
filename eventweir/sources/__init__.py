"""Readers for Parquet tables, text files in landing directories, and the records they contain."""
