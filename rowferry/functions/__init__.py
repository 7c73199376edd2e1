"""Column expressions for value normalisation, CSV conversion, type mapping and row digests."""
