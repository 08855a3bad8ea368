"""Jobs for event logs and text corpora."""
