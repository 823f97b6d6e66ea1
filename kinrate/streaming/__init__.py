"""Structured Streaming jobs: loading, counting, profiling and scoring as data arrives."""
