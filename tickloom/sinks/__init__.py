"""Idempotent sinks whose output stays correct when a batch is retried."""
