"""Reusable DataFrame transformations: cleaning, gold metrics and skew-resistant operators."""
