"""Structured Streaming jobs that keep the stored friend graph, profiles and results current."""
