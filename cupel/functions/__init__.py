"""Column expressions for naming, record hashing, string typing, CSV/JSON parsing and masking."""
