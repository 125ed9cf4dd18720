"""Batch analytics for feeds, events, speed time series and the road network."""
