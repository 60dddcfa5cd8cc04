"""Continuous Type 1 maintenance of a dimension from a change feed."""
