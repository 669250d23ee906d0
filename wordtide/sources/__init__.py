"""Sources: stored tables, line streams, literal lines and JDBC relations."""
