"""Build daily tables from JSON feeds with late-arriving and updated records using Spark."""

__version__ = "0.1.0"
