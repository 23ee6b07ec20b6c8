"""Plans over the stored candles."""
