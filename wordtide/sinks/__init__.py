"""Sinks: text lines, versioned tables, JDBC appends and staged inserts."""
