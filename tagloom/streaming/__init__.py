"""Structured Streaming jobs that keep log and order tags current as data arrives."""
