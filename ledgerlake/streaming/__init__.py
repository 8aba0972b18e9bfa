"""Structured Streaming flows that write to versioned tables exactly once."""
