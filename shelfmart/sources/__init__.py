"""Declared schemas, raw readers and the versioned table store."""
