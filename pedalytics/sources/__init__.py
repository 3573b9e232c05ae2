"""Schemas, table loading, delimited lookup files, sinks and the shared work folder."""
