"""Readers for the shop's exports and uploaded files."""
