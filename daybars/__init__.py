"""Market breadth, limit-up analysis and quote ingestion for daily share data, on Apache Spark."""

from daybars.market import Market
from daybars.period import DateWindow
from daybars.session import build_session

__all__ = ["DateWindow", "Market", "build_session"]
