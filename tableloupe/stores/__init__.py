"""Persistent tables that are updated across runs and remain readable if a run is interrupted."""
