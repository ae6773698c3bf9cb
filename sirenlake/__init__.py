"""Load, store, publish and analyse emergency-call records with Apache Spark."""

__version__ = "0.1.0"
