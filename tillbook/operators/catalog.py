"""Build the retail chain's product catalogue, and search products and suppliers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import CatalogRules
from tillbook.functions.rules import literal_columns
from tillbook.functions.text import contains_term, matches_any, starts_with_term
from tillbook.operators.masters import get_master_records

# Maps each search mode to the column to search and the match predicate.
SEARCH_MODES = {
    "sku_prefix": ("sku", starts_with_term),
    "sku_contains": ("sku", contains_term),
    "name_prefix": ("product_name", starts_with_term),
    "name_contains": ("product_name", contains_term),
}


@dataclass(frozen=True)
class Search:
    """A product search. The term is a case-insensitive literal and must not be empty."""

    mode: str
    term: str

    def __post_init__(self) -> None:
        if self.mode not in SEARCH_MODES:
            raise ValueError(
                f"search mode {self.mode!r} is not one of {', '.join(SEARCH_MODES)}"
            )
        if not self.term:
            raise ValueError("a product search needs a term")


def build_product_catalog(
    products: DataFrame, rules: CatalogRules = CatalogRules()
) -> DataFrame:
    """Return active products created by the chain's staff since launch, or with a long barcode."""
    is_staff_created = matches_any("created_by", rules.creators) & (
        F.col("product_id") >= rules.first_product_id
    )
    has_long_sku = F.length(F.rtrim("sku")) > rules.longest_foreign_sku
    chain_products = products.filter(
        F.col("active") & (is_staff_created | has_long_sku)
    )
    return chain_products.select("product_id", "sku", "product_name")


def search_products(catalog: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return a row per search and matching product, in one scan. ``found_in`` is the searched text."""
    matches = []
    for search_no, search in enumerate(searches, start=1):
        search_col, predicate = SEARCH_MODES[search.mode]
        metadata_cols = literal_columns(
            search_no=search_no, search_mode=search.mode, term=search.term
        )
        match_struct = F.struct(*metadata_cols, F.col(search_col).alias("found_in"))
        matches.append(F.when(predicate(search_col, search.term), match_struct))
    return _explode_matches(catalog, matches)


def search_suppliers(masters: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return a row per term and supplier whose name contains it. An empty term matches all."""
    matches = [
        F.when(
            contains_term("supplier_name", term),
            F.struct(*literal_columns(search_no=search_no, term=term)),
        )
        for search_no, term in enumerate(terms, start=1)
    ]
    return _explode_matches(get_master_records(masters, "supplier"), matches)


def _explode_matches(df: DataFrame, matches: Sequence[Column]) -> DataFrame:
    if not matches:
        raise ValueError("nothing to search for")
    matched = df.withColumn("hit", F.explode(F.array(*matches))).filter(
        F.isnotnull("hit")
    )
    return matched.select("hit.*", *df.columns)
