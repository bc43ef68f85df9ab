"""Column expressions shared by the operators (labels, time arithmetic, money, keys)."""
