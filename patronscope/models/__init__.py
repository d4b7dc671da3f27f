"""Distributed classifiers and their cross-validation."""
