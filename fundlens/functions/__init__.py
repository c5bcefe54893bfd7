"""Column expressions, per-key patterns and distributed ranks shared by the operators."""
