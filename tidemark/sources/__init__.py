"""Data sources and sinks: tables, topics, the feature history and the online store."""
