"""DataFrame-to-DataFrame operators of the recommendation pipeline."""
