"""Structured Streaming jobs: file and topic sources, routing, windows, count windows, changelogs."""
