"""Transform staged lines into sales: reconstruction, deduplication, normalization, aggregation and classification."""
