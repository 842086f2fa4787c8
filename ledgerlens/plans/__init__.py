"""Whole jobs: read the stored tables from a folder and compose operators."""
