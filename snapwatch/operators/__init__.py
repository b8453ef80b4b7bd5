"""Relational operators: filters, change detection, stock reading, commands and targets."""
