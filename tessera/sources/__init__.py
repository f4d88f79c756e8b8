"""Readers and writers: corpora, stored term lines, weight tables and models."""
