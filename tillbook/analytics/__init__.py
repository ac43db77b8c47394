"""Analyses beyond the daily reports: data quality, stores, products, customers and baskets."""
