"""Serving layer: a unified view of historical batch data and recent speed layer data."""
