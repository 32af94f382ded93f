"""Spark pipelines that build model-ready tables from stock message-board activity and daily prices."""

__version__ = "0.1.0"
