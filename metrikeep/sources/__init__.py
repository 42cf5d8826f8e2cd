"""Data sources and sinks: tables, snapshots, exports and spooled text files."""
