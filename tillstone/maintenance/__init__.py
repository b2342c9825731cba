"""Incremental, batch-by-batch maintenance of stored marts without full rebuilds."""
