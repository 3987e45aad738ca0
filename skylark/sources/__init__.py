"""Declared schemas, table readers, file-backed topics and sinks."""
