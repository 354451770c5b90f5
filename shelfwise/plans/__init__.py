"""Shared sub-plans: sales facts at line, order, book and customer grain, and distributed ordering."""
