"""The warehouse models: staging views, star schema, wide table, aggregates and dashboard data."""
