"""Structured Streaming jobs that keep stored tables consistent with a batch run over all input so far.

Rows can arrive weeks late and attribution has no lookback limit, so no job uses a watermark.
"""
