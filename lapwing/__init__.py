"""Lapwing: a Spark data product for motorsport timing, from raw responses to season reports."""

from lapwing.models.timing import Timing
from lapwing.session import get_session
from lapwing.sources.warehouse import Warehouse

__all__ = ["Timing", "Warehouse", "get_session"]
