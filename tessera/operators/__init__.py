"""Reusable DataFrame operators: running counts and prefix sums, top k, entropy, moments, least squares, k-means."""
