"""Column expressions used by the panel operators."""
