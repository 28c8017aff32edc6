"""Bitemporal purchase history over change-data-capture feeds, on PySpark."""

from asknown.plans.warehouse import Warehouse
from asknown.rules import Rules
from asknown.session import build_session
from asknown.sources.layout import Layout
from asknown.sources.tables import Feeds

__all__ = ["Feeds", "Layout", "Rules", "Warehouse", "build_session"]
