"""Structured Streaming jobs over the match and goal feeds."""
