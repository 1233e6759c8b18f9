"""Spark jobs that profile, clean, validate, publish and model raw brokerage and banking feeds."""

__version__ = "0.1.0"
