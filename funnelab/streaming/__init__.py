"""Structured Streaming jobs: message landing, parsing and live funnels."""
