"""Batch step runtime analysis based on log timestamps."""
