"""Data sources and sinks: input tables, the data lake, warehouses and scratch storage."""
