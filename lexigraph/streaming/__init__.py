"""Structured Streaming word counts: line sources, running and windowed counts, sinks."""
