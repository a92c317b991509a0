"""Column expression helpers: column names, missing and finite values, predicates, binning and text parsing."""
