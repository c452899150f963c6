"""Shared storage and the tables that jobs persist there between runs."""
