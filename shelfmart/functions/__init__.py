"""Column expressions shared by the operators (text, tiles, keys)."""
