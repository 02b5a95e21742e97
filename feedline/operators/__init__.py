"""DataFrame-to-DataFrame steps: conform, stamp, evolve, rank, compare."""
