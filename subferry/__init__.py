"""Migrate an internet provider's subscribers from a legacy database to a new one using Spark."""

__version__ = "0.1.0"
