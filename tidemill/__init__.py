"""Keyed, windowed and stateful analytics over tables and streams, built on PySpark."""

__version__ = "0.1.0"
