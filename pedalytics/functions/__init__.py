"""Reusable Column expressions: money, exact ratios, bands and periods."""
