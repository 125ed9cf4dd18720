"""Predefined queries for individual stages of the streaming jobs, with their SQL equivalents."""
