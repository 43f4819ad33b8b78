"""Warehouse loaders, integrity checks, reports and jobs built from the operators."""
