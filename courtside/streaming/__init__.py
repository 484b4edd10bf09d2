"""Structured Streaming jobs over live scoreboard snapshots."""
