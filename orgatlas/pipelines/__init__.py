"""Pipelines that update a store by applying plans to DataFrames and committing the results."""
