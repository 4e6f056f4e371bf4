"""Structured Streaming jobs that append windowed partial counts to the results log."""

__all__ = [
]
