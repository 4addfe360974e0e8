"""Jobs that process the facility service's JSON views."""
