"""Models for target column analysis beyond pairwise correlations."""
