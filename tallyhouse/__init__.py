"""Spark pipeline that loads retail sales from CSV files into a validated star schema and builds reports."""

from tallyhouse.session import create_session
from tallyhouse.sources.warehouse import Warehouse

__all__ = [
    "Warehouse",
    "create_session",
]
__version__ = "0.2.0"
