"""Database estate audits: deployed objects, their usage, and drift from source control."""
