"""Structured Streaming jobs that consume the export message feed."""
