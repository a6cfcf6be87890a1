"""Continuously maintained aggregates over submissions read as a stream."""
