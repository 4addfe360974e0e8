"""Jobs that process the invoice database and its load history."""
