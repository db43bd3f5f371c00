"""Geospatial analysis of plant and job site locations and the cost of travel between them."""
