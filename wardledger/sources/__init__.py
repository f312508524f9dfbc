"""Readers and writers for tables, reports, scratch data and job state."""
