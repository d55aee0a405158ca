"""Analyses of generation, wind and curtailment, computed from the raw feeds."""
