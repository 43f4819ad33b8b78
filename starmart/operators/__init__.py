"""Reusable DataFrame operators: ordered numbering, first-row-wins, joins, ranks, quantiles."""
