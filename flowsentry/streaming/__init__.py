"""Structured Streaming jobs: continuous scoring and current open ports."""
