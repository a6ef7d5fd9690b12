"""Structured Streaming jobs. Each maintains a table and resumes from its checkpoint."""
