"""Structured Streaming jobs over firewall log streams."""
