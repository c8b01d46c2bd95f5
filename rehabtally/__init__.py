"""Spark pipelines for statistical analysis and feature engineering on hand-typed clinic records."""
