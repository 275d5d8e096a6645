"""Queries for each study. Each takes a SparkSession and a directory of input tables."""
