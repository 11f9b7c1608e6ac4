"""Structured Streaming jobs. Each one restarts from a checkpoint and tolerates replays."""
