"""Web-session analytics on Spark, with differentially private releases."""

__version__ = "0.1.0"
