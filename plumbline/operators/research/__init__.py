"""Cross-asset research: coverage, risk, timing, allocation and co-movement."""
