"""DataFrame-to-DataFrame operators of the planning jobs."""
