"""The study's pipeline stages, each transforming input DataFrames into one output DataFrame."""
