"""Structured Streaming jobs: the stateful log split and the change-feed streams."""
