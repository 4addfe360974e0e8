"""Jobs for general ledger lines."""
