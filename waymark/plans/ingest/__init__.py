"""Ingest landed job-board responses into extracts and vacancy tables."""
