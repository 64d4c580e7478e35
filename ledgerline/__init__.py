"""Spark jobs for a health insurer's back office: mailings, logs, feeds, access and database audits."""

__version__ = "0.1.0"
