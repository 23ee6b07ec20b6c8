"""Plans that run the history jobs against recorded responses."""
