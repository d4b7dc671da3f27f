"""Feature engineering and propensity modelling for patron records, on Apache Spark."""

__version__ = "0.1.0"
