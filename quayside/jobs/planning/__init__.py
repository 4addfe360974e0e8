"""Jobs that process the planning service's chunked CSV exports."""
