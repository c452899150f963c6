"""Spark ML jobs that impute missing catalogue data and predict stock outcomes."""

from stockfeed.learning.materials import attribute_suggestions
from stockfeed.learning.prices import price_estimates
from stockfeed.learning.sellouts import sellout_risk
from stockfeed.learning.size_scales import size_curve_clusters

__all__ = [
    "attribute_suggestions",
    "price_estimates",
    "sellout_risk",
    "size_curve_clusters",
]
