"""Test helpers: a brute-force reference implementation of the session rules, synthetic tables and comparisons."""
