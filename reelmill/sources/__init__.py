"""Data sources and sinks: CSV files, source datasets and catalog tables."""
