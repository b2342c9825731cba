"""Data quality validation, profiling and quarantine, from CSV lines to marts."""
