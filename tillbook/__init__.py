"""Retail point-of-sale analytics on Apache Spark."""

from tillbook.settings import CategoryRule, Daypart, Settings

__all__ = ["CategoryRule", "Daypart", "Settings"]
