"""Models trained on historical tracks and used to score new records."""
