"""Approximate aggregations using mergeable sketches, and deterministic sampling."""
