"""Household analytics, computed for all portfolios at once."""
