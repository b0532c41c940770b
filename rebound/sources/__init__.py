"""Reading and writing the purchase table and its delivered feeds."""
