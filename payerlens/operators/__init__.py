"""Reusable DataFrame operators: guarded broadcast, one row per key, top-k, interval coverage."""
