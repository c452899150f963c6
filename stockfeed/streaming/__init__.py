"""Structured Streaming jobs that keep stored tables and the feed up to date."""

from stockfeed.streaming.activity import BranchActivity, stream_branch_activity
from stockfeed.streaming.alerts import SelloutAlerts, stream_sellout_alerts
from stockfeed.streaming.availability import SizeAvailability, stream_size_availability
from stockfeed.streaming.barcodes import FirstBarcodes, stream_barcode_per_sku
from stockfeed.streaming.current_stock import CurrentStock, stream_current_stock
from stockfeed.streaming.registration import StyleRegistration, stream_register_styles

__all__ = [
    "BranchActivity",
    "CurrentStock",
    "FirstBarcodes",
    "SelloutAlerts",
    "SizeAvailability",
    "StyleRegistration",
    "stream_barcode_per_sku",
    "stream_branch_activity",
    "stream_current_stock",
    "stream_register_styles",
    "stream_sellout_alerts",
    "stream_size_availability",
]
