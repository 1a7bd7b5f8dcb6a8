"""Analytical reports on approaches and asteroids.

Each report is a DataFrame transformation plus a `(spark, data_dir)` job that runs it on extracts.
"""
