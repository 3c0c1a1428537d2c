"""Column expressions shared by all models."""
