"""Structured Streaming jobs that keep the layers current as files and loads arrive."""
