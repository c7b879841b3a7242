"""Structured Streaming jobs that keep warehouse tables up to date.

Rows can arrive months after their event time and must not be dropped, so no job uses a
watermark: late rows update the result instead. Each job returns its started streaming query.
"""
