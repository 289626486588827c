"""Turns raw flight-route events into clean, deduplicated and audited tables on Spark."""

from routeloom.rules import RouteRules

__all__ = ["RouteRules"]
__version__ = "0.1.0"
