"""Readers for the input tables and landed delimited export files."""

from tabflow.sources.csv import read_csv, read_delimited
from tabflow.sources.tables import read_table

__all__ = ["read_csv", "read_delimited", "read_table"]
