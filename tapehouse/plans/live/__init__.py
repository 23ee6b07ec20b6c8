"""Plans that run the streaming jobs over recorded input."""
