"""Reporting, data quality, batch and streaming jobs for a project portfolio, on Apache Spark."""

from taskfolio.session import start_session
from taskfolio.sources.portfolio import Portfolio, read_feed, read_portfolio
from taskfolio.sources.table_folder import TableFolder

__all__ = ["Portfolio", "TableFolder", "read_feed", "read_portfolio", "start_session"]
