"""Table schemas, table lookup, and parsers for raw vendor and broker data."""
