"""Point-in-time features, data quality checks and models for motor-racing archives, built on Spark."""

from pitwall.session import build_session
from pitwall.sources.archive import Archive

__all__ = ["Archive", "build_session"]
