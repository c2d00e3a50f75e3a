"""Readers for the raw tables and their text renderings, and sinks for results."""
