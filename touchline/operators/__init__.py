"""DataFrame-to-DataFrame operators: cleaning, modelling, checks, history and measures."""
