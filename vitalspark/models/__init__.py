"""Correlations and model fitting. All data scans run in Spark; only cross-product sums are collected to the driver."""
