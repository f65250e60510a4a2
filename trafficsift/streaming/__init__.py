"""Structured Streaming versions of the recurring jobs, with checkpoint recovery."""
