"""Structured Streaming jobs. Each stores its result in a table and resumes from its checkpoint."""
