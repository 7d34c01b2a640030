"""Troylake: a Spark warehouse for precious-metal prices and their economic drivers."""

__version__ = "0.1.0"
