"""Exact and approximate (sketch-based) reports on attribution, journeys, audiences and feed quality."""
