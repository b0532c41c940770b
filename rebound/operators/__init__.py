"""DataFrame -> DataFrame analytics over the purchase table."""
