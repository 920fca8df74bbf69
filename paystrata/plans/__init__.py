"""Batch jobs that read lake tables, apply a layer's transformations and write the result."""
