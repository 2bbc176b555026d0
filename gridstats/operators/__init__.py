"""DataFrame operators: joins, spatial joins, weights and statistics."""
