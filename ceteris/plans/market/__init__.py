"""Jobs for company financial statements and stock returns."""
