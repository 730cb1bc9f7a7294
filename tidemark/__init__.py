"""Tidemark turns event streams into machine-learning features and point-in-time-correct training data."""

__version__ = "0.1.0"
