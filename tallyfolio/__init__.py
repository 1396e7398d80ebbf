"""Reconcile hotel claims against the company's payment orders on Spark."""

from tallyfolio.session import build_session
from tallyfolio.sources.book import Book

__all__ = ["Book", "build_session"]
