"""Supervised and unsupervised learning.

A grid search with one MLlib fit per hyperparameter setting and fold scans the data thousands of times.
This package trains all settings and folds together, so the number of passes is independent of grid size.
MLlib is still used for single fits that it handles well, such as tree ensembles.
"""
