"""Structured Streaming: micro-batch sinks and the alarm monitor."""
