"""Whole jobs: the star build, publishing, reloads, merges and the dashboard refresh."""
