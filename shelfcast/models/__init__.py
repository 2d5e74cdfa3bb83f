"""Numerical routines that Spark tasks apply to grouped demand series."""
