"""Reusable DataFrame operators: ranking, null-aware set tests, surrogate keys, bounded broadcast."""
