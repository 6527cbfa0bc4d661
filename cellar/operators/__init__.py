"""DataFrame building blocks: deduplication, pairs, metrics, corrections, reshaping."""
