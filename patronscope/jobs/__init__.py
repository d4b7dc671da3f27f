"""Batch entry points that take inputs and write results to a folder."""
