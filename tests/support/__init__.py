"""Test helpers: table comparisons and single-machine reference implementations of the estimators."""
