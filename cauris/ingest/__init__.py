"""Ingestion of landed data: rate responses, transfer batches and country indicators."""
