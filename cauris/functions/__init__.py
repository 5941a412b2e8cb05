"""Native column expressions (no Python UDFs) for exact money, time, strict JSON and statistics."""
