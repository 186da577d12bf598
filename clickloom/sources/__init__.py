"""Data sources and sinks: tables, topics and the shared work folder."""
