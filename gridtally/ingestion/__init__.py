"""Ingest feed responses from the landing zone into the raw stores.

A pull is a single fetch of one date, or of the full unit registry, and may span many responses.
Pulls are loaded all-or-nothing: otherwise a bad response would look like units that did not run.
"""
