"""PySpark analytics for a local-business review site: ratings, recommendations, check-ins and maps."""

__version__ = "0.1.0"
