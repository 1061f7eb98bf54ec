"""Column expressions shared by the loads and reports."""
