"""Generate, load, audit, refresh and query an eight-table order warehouse with Spark."""

from orderhouse.session import build_session
from orderhouse.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
