"""Spark MLlib models that infer values which lookups and rules cannot provide."""
