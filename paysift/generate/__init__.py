"""Synthetic stand-in tables generated on the cluster from ``spark.range``."""
