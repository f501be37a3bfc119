"""Staging, intermediate and metric tables derived from the two production tables."""
