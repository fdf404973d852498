"""Skew-tolerant DataFrame transformations. None requires all rows of a key to fit in a single task."""
