"""DataFrame-to-DataFrame operators of the retail stock jobs."""
