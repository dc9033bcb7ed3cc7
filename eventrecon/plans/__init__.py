"""Whole jobs composed from the operators: one run, many windows, incremental runs, sinks."""
