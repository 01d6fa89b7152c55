"""Readers for stored tables, landing folders, topics and synthetic data."""
