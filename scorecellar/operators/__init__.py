"""Domain-independent DataFrame operators."""
