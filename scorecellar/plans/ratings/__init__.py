"""Queries for the movie rating study."""
