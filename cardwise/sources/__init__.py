"""Sources and sinks: raw table readers, JSON files, HTTP feeds, JDBC and file-system helpers."""
