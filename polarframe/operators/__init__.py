"""DataFrame operators: filters, joins, aggregations and windows over the tables."""
