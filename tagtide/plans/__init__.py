"""Query plan building blocks for large, skewed data: checkpoints, lookup joins, rankings and matrix products."""
