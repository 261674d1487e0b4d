"""Bookend correlates asynchronous payment requests with responses, in batch and streaming."""

__version__ = "0.1.0"
