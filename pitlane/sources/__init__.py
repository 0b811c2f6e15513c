"""Readers for the loaded raw archive tables and for raw timing files."""

from pitlane.sources.archive import read_table, RAW_TABLES

__all__ = ["read_table", "RAW_TABLES"]
