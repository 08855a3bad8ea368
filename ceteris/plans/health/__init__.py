"""Jobs for disease reports and health survey responses."""
