"""Plans over history API requests, their responses and the client log."""
