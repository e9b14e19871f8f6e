"""Structured Streaming versions of the trip load, the aggregates and weather landing."""
