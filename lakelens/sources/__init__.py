"""Readers and writers: the project tables, file formats, the dated lake zones
and REST sources."""

from lakelens.sources.tables import read_table

__all__ = ["read_table"]
