"""DataFrame transformations that process all symbols at once and do not modify stored data."""
