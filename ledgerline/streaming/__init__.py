"""Structured Streaming jobs that keep tables up to date as files arrive.

Rows in these feeds can arrive weeks late and must still be processed, so no stream uses a watermark. Results are
independent of arrival order, batching and restarts.
"""
