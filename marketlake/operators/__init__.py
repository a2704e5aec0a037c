"""General batch operators: projections, joins, aggregates, windows, top-n, sets and text."""
