"""Plans over the symbol masters."""
