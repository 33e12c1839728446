"""Session, customer and market basket analytics beyond simple aggregations."""
