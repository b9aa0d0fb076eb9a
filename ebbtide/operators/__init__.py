"""DataFrame-to-DataFrame operators of the win-back jobs."""
