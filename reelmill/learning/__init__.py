"""Spark MLlib models that impute missing catalog values and cluster titles."""
