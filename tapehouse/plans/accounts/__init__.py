"""Plans over account events from the order sockets."""
