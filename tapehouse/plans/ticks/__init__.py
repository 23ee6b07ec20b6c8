"""Plans over the stored ticks."""
