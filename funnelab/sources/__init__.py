"""Sources and sinks: stored tables, CSV exports, landed JSON lines, message streams."""
