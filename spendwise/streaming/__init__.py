"""Structured Streaming jobs that keep the maintained tables current."""
