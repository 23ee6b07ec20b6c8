"""Plans over option and futures history."""
