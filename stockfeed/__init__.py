"""Spark jobs that turn a retailer's stock tables into a web shop feed, and analyse them."""

from stockfeed.config import FeedConfig
from stockfeed.sources.tables import Tables

__all__ = ["FeedConfig", "Tables"]
