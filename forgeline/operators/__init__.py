"""Reusable DataFrame operators: latest row per key, joins, quality checks, ranks, merges, components."""
