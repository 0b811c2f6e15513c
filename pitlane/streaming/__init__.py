"""Structured Streaming jobs that keep canonical tables and live views current."""
