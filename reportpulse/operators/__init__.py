"""DataFrame -> DataFrame steps of the sentiment and topic jobs."""
