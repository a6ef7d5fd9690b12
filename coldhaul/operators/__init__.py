"""Reusable DataFrame transformations that take their columns and rules as parameters."""
