"""Sinks that write to catalog tables and CSV directories."""
