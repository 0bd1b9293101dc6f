"""Streaming jobs: the batch results kept current while rows arrive."""
