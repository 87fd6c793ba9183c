"""Reusable DataFrame operators: counter differencing, intervals, summaries, ranking."""
