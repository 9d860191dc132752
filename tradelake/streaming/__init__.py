"""Structured Streaming jobs over the landing folder (see ``tradelake.streaming.landing``)."""

__all__ = []
