"""Column-level building blocks: stable keys, grid cells, exact rounding, rules."""
