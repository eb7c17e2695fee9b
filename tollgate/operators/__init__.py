"""Reusable DataFrame operators: filters, joins, aggregates, deduplication, ordering, unions and
data-quality checks."""
