"""DataFrame -> DataFrame transformations: staging, mart, quality, insights, statistics, models."""
