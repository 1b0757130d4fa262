"""Inputs of the lake: landed files, landing-zone metadata and catalog tables."""
