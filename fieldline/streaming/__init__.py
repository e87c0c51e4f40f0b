"""Structured Streaming versions of the jobs, driven by ``readStream`` sources."""
