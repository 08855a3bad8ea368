"""Estimators with standard errors.

Each estimator is expressed as sums over rows, computed on the executors. Only matrices whose size depends on the
number of terms are collected and solved on the driver.
"""
