"""Structured Streaming jobs over trip topics: decoding, event time,
tumbling and session windows, pass-through copies and backlog drains."""
