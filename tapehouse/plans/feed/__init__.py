"""Batch plans over the landed feed."""
