"""Readers for raw sales in tables, CSV files and cell grids, and writers for results."""
