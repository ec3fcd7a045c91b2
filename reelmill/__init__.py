"""Conform a film catalog and a ratings feed into one table on Spark, and report on it."""

from reelmill.settings import Rules, Settings, WriteMode
from reelmill.warehouse import Warehouse

__all__ = ["Rules", "Settings", "Warehouse", "WriteMode"]
