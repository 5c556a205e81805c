"""Streams over file arrivals, with checkpoints for exactly-once results per file."""
