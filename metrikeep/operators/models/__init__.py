"""Models trained on monitoring history. Both training and scoring use aggregations and joins."""
