"""Audit, clean, verify and report on messy sales exports with Apache Spark."""

__version__ = "0.2.0"
