"""Reusable DataFrame operators: ordering and ranking, nested JSON cells,
equal allocation, merges into stored tables and graph components."""
