"""Batch jobs that publish tables and models to an output directory and are safe to rerun."""
