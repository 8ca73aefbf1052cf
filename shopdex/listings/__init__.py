"""Listing transformations: import, cleaning, merging, matching and history tracking."""
