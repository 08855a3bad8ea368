"""Jobs for annual household panel data."""
