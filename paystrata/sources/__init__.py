"""Data sources and sinks: landing folders, topics, lake tables and databases."""
