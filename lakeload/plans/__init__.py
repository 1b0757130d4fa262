"""Whole jobs built from the operators: loads, repair, queries and reports."""
