"""Domain-neutral operators: snapshots, year windows, lookups, blend, graph and similarity."""
