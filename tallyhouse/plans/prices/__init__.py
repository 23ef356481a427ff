"""Competitor price monitoring over stored retailer search pages."""
