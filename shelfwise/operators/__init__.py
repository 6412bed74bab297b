"""DataFrame -> DataFrame operators: validation, cleaning, deduplication, as-of join, quality."""
