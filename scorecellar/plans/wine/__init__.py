"""Queries for the wine quality study."""
