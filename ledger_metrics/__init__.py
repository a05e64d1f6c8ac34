"""Spark jobs to load, validate and analyse the transaction ledger of a subscription business."""

__version__ = "0.2.0"
