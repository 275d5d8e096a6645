"""Column expressions for parsing, transforms, seeded sampling and tail probabilities."""
