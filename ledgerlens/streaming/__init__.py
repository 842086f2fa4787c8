"""Structured Streaming versions of the clean load and the admission."""
