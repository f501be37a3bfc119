"""Loads, audits and analyses loan-level mortgage releases on Apache Spark."""

__version__ = "0.1.0"
