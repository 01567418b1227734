"""Column expressions shared by the operators: JSON, time, money and text."""
