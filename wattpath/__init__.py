"""Find and learn minimum-energy routes in a road network with PySpark."""

__version__ = "0.1.0"
