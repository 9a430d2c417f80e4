"""Operators for preparing text corpora: filtering, deduplication, scoring, formatting, packing."""
