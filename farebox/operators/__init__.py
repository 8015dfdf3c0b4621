"""Generic DataFrame operators: projection, filters, joins, aggregation,
deduplication, ordering, sets, data-quality checks, load strategies,
batch scoring and vector retrieval."""
