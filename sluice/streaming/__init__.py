"""Structured Streaming: keyed state, restartable sinks and stream jobs."""
