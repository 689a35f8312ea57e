"""Operators that prepare text for training language models: extraction, dedup, scoring, mixing."""
