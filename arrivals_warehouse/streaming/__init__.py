"""Structured Streaming jobs that keep tables current as monthly arrival files land."""

__all__ = []
