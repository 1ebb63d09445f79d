"""File and JDBC sinks."""
