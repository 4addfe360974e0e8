"""Jobs that analyze the column metadata of source tables."""
