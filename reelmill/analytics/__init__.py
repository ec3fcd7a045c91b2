"""Exact and approximate analytics on movies, catalog growth and the ratings feed."""
