"""Column-level helpers: JSON track parsing, time formatting and identifiers."""
