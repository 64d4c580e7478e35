"""Validation, loading and history tracking for the quarterly drug product feed."""
