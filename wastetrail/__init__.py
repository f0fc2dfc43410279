"""Harmonise, publish and analyse national registers of chemical waste transfers on Spark."""

__version__ = "0.1.0"
