"""DataFrame -> DataFrame operators: cleaning, merging, modelling, reports, checks."""
