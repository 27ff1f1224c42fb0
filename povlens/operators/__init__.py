"""Reusable DataFrame operators: relational blocks, reshaping and profiles."""
