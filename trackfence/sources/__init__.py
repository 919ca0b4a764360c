"""Data I/O: declared schemas, source tables, the state store and file exports."""
