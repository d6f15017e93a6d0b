"""DataFrame-to-DataFrame operators of the finance pipeline."""
