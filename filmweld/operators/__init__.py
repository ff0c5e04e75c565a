"""Reusable DataFrame transformations. None collects an unbounded group into a single task."""
