"""DataFrame operators: staging, per-order rollups, windows, ranking,
profiling, quality rules and reconciliation."""
