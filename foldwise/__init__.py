"""Spark jobs for classification: data preparation, cross-validated training and model evaluation."""

__version__ = "0.1.0"
