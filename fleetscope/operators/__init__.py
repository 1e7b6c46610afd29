"""Reusable DataFrame operators: weighted join keys, rankings with
ties, latest row per key and connected components."""
