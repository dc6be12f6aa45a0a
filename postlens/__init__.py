"""postlens: enrich, geolocate, route and expire a stream of social posts on Spark."""

__version__ = "0.1.0"
