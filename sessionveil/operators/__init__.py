"""Exact operators, implemented as plain DataFrame transformations."""
