"""Data sources and sinks: raw files, stored tables and the shared scratch folder."""
