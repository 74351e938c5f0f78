"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    catalog,
    feeds,
    imports,
    orders,
    payroll,
    posting,
    sales,
    stock,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (orders, sales, stock, posting, imports, catalog, feeds, payroll)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and tuple(inspect.signature(function).parameters) == ("spark", "data_dir")
}
