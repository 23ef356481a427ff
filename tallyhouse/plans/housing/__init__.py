"""Screening, maintenance and price models for the property register."""
