"""Structured Streaming jobs and sinks: relay, delivery, upserts and stream monitors."""
