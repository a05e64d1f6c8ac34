"""Skew handling and fault tolerance utilities for running the operators on a cluster."""
