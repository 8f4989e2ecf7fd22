"""Structured Streaming jobs that keep the panel, signals and portfolio current as the feed arrives."""
