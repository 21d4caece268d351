"""DataFrame operators: joins, periods, aggregates, ordering, quality checks, loads."""
