"""Reusable column expressions: status rules, money arithmetic, labels, text parsing."""
