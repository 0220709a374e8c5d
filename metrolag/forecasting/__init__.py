"""Seasonal travel time forecasts for each segment."""
