"""Data sources: databases, the export and view services, and CSV files."""
