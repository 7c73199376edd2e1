"""DataFrame operators that split, copy, merge, compare and validate tables."""
