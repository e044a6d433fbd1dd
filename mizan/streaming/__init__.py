"""Structured Streaming versions of the revenue reports."""
