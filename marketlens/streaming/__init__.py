"""Structured Streaming versions of the marketplace counts, with exactly-once sinks."""
