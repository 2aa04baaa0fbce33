"""Structured Streaming jobs that incrementally update tables as files land.

Late data is always accepted, so a watermark could never evict a reading. Per-reading state is
therefore kept in tables rather than the state store: a batch reads and rewrites only the
quarter-day partitions it affects, and replays are idempotent.
"""
