"""Tillbook: Spark jobs for the back office of a retail chain."""

from tillbook.config import CatalogRules, Chain, PayPolicy, PostingRules
from tillbook.session import build_session
from tillbook.sources.books import Books
from tillbook.sources.tables import Tables

__all__ = [
    "Books",
    "CatalogRules",
    "Chain",
    "PayPolicy",
    "PostingRules",
    "Tables",
    "build_session",
]
