"""Jobs for census income records."""
