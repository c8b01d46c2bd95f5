"""Analyses of clinic records, implemented as DataFrame transformations."""
