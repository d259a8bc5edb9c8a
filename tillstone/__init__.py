"""Payment, complaint and macroeconomic analytics on Apache Spark."""

from tillstone.session import build_session
from tillstone.sources.published import read_table

__all__ = ["build_session", "read_table"]
