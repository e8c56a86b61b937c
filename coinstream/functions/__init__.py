"""Column expressions shared by the operators: decimal conforming, text and time helpers."""
