"""Structured Streaming versions of the corpus and image jobs."""
