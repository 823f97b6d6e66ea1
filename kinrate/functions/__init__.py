"""Column expressions shared by kinrate's operators."""
