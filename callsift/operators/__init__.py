"""DataFrame-to-DataFrame operators of the classification workflow."""
