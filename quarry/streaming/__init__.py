"""Structured Streaming: sources, running aggregations and restartable sinks."""

from quarry.streaming import operators, sinks, sources

__all__ = ["operators", "sinks", "sources"]
