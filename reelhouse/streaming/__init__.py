"""Structured Streaming jobs: continuous upserts of delivered records."""
