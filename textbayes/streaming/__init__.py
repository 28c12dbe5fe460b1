"""Structured Streaming jobs: incoming documents and arriving corpus files."""
