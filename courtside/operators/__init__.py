"""DataFrame-to-DataFrame operators of the statistics pipeline."""
