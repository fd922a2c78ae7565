"""Column expressions shared by the operators: type names, value rendering, value checks, sizing."""
