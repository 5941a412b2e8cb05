"""Data quality: declarative checks, rate feed freshness and load audits."""
