"""DataFrame-to-DataFrame operators of the rates pipeline."""
