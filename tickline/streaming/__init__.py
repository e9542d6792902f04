"""Structured Streaming jobs over landing folders: returns log, deduplication, bar upserts,
latest bar, windowed volume, continuous alignment, lookup answers, quote upserts, dump split."""
