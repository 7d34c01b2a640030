"""Predefined queries. Each takes a SparkSession and a feed directory and returns a DataFrame.

Queries that write tables use a new scratch warehouse under the shared checkpoint directory, so they
never modify their input or a persistent warehouse. To update those, use ``troylake.jobs``.
"""
