"""Column expressions shared by the operators: JSON shredding and text rules."""
