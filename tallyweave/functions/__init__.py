"""Column expressions shared by the operators: text, numbers and time."""
