"""Query plan helpers shared by the operators: checkpoints, size-aware joins and small DataFrames."""
