"""Typed readers for the input tables and the CSV delivery parser."""

from salesmart.sources.tables import InputTables, read_input, read_inputs

__all__ = ["InputTables", "read_input", "read_inputs"]
