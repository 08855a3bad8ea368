"""Jobs for home value prediction and census tract similarity."""
