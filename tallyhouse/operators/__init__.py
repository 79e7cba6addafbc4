"""Skew-tolerant DataFrame transformations that are independent of the goals domain."""
