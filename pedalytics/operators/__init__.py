"""Analyses as pure functions from a SalesModel to a DataFrame."""
