"""Training-data preparation: tokenizing, cleaning, deduplicating, scoring and mixing documents."""
