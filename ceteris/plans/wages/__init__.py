"""Analyses of wages, schooling and employment."""
