"""A Spark data warehouse for retail purchases, customer movie reviews and review logs."""

__version__ = "0.1.0"
