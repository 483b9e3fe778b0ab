"""Structured Streaming versions of the bed-line and registry feeds."""
