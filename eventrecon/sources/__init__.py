"""Readers: lake tables, search-API CSV pages, the log search API and the warehouse."""
