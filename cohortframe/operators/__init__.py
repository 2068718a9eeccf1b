"""Composable DataFrame operators: lookups, filters, keep-last, reshaping, joins, merges."""
