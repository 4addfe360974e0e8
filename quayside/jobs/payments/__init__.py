"""Jobs that process landed payment files."""
