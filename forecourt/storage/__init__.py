"""Storage layer: a shared scratch directory for intermediate results, stores for final outputs."""
