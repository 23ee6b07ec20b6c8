"""Plans that move candles between archives, files, tables and databases."""
