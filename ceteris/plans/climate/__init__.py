"""Emissions by country and year."""
