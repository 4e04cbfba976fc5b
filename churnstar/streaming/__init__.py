"""Structured Streaming jobs: scoring requests on arrival and applying the
customer change feed batch by batch."""
