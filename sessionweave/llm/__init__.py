"""Operators that prepare text for training language models. See ``README.md`` in this folder."""
