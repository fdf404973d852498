"""Suggestions for records that the exact match misses or mismatches. They do not change the match result."""
