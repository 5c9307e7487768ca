"""Operators for preparing large text collections: deduplication, extraction, filtering, packing, scoring."""
