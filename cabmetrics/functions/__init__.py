"""Column expressions shared by batch, streaming and SQL-view code."""

from cabmetrics.functions import rounding, trips, weather

__all__ = ["rounding", "trips", "weather"]
