"""Reusable DataFrame operators: newest-per-key, filters, size-checked joins,
data tests, exact medians, top-k and graph components."""
