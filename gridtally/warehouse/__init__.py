"""Materialized marts: full builds, quality-gated builds and incremental refreshes."""
