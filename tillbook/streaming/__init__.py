"""Structured Streaming versions of the jobs. Each micro-batch is committed exactly once."""
