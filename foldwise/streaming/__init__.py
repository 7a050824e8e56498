"""Structured Streaming jobs that update tables incrementally, handling late, duplicate and corrected records."""
