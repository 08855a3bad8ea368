"""Jobs for a property insurance portfolio."""
