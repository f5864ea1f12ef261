"""Train, evaluate and apply customer-retention classifiers on Spark."""

__version__ = "0.1.0"
