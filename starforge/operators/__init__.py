"""DataFrame-to-DataFrame operators: keys, lookups, dimension and fact merges, checks, extraction."""
