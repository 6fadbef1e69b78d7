"""Reports on supplier locations and product ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import finite_or_null
from tablewright.operators.lookups import Lookup, apply_lookups
from tablewright.operators.ordered import number_rows
from tablewright.operators.ranking import filter_extreme_rows
from tablewright.plans.orders.model import OrderBook


def listing(book: OrderBook, sort_by: str = "supplier_name") -> DataFrame:
    """Return all suppliers sorted by ``sort_by``, with the row number ``place`` as the first column."""
    numbered = number_rows(book.suppliers, [sort_by, "supplier_id"], "place").rows
    return numbered.select("place", *book.suppliers.columns).orderBy("place")


def per_country(book: OrderBook, threshold: int) -> DataFrame:
    """Count suppliers per country, highest count first, flagging countries above the threshold."""
    supplier_count = F.count("*")
    return (
        book.suppliers.groupBy("country")
        .agg(
            supplier_count.alias("num_suppliers"),
            (supplier_count > threshold).alias("over_threshold"),
        )
        .orderBy(F.desc("num_suppliers"), "country")
    )


def _aggregate_product_ranges(book: OrderBook) -> DataFrame:
    """Compute the product count and average price per supplier name.

    Suppliers that share a name are grouped together and their products are deduplicated.
    """
    price = finite_or_null(F.col("price").cast("double")).alias("price")
    offers = apply_lookups(
        book.offers,
        Lookup(book.products.select("product_id", price), ["product_id"], "inner"),
        Lookup(
            book.suppliers.select("supplier_id", "supplier_name"),
            ["supplier_id"],
            "inner",
        ),
    )
    distinct_products = offers.groupBy("supplier_name", "product_id").agg(
        F.max("price").alias("price")
    )
    return distinct_products.groupBy("supplier_name").agg(
        F.count("*").alias("total_products"), F.avg("price").alias("avg_price")
    )


def product_ranges(book: OrderBook) -> DataFrame:
    """Return the distinct product count and average product price per supplier name."""
    return _aggregate_product_ranges(book).orderBy("supplier_name")


def fewest_products(book: OrderBook) -> DataFrame:
    """Return all supplier names tied for the fewest products, excluding those with none."""
    counts = _aggregate_product_ranges(book).select(
        "supplier_name", F.col("total_products").alias("product_count")
    )
    return filter_extreme_rows(counts, F.min, "product_count")
