"""Structured Streaming versions of the running tallies and ingests."""
