"""DataFrame operators: cleaning, normalization, trajectories, cells, survey, integrity."""
