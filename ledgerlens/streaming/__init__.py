"""Incremental jobs on Structured Streaming: landing pages as they arrive, fetch
counts per hour, the growing geocoding cache and the set of ids with false
duplicates. Each is restartable from its checkpoint folder."""
