"""Warehouse operators: DataFrame-to-DataFrame functions, batch forms."""
