"""Jobs for general ledger journal headers."""
