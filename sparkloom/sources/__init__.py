"""Readers for the job tables and for raw text, delimited and key/value files."""
