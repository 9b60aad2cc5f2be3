"""DataFrame -> DataFrame steps of the three kinds of work."""
