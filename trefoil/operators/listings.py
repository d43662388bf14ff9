"""Entity resolution for tickers that are listings of the same issuer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from trefoil.functions.text import clean_ticker, has_text, is_blank, strip_text
from trefoil.operators.components import find_connected_components
from trefoil.operators.relational import join_lookup

IDENTIFIERS = ("cik", "weburl")


def link_listings(raw_ratings: DataFrame) -> DataFrame:
    """Map each ticker to its `issuer` and that issuer's `listing_count`.

    Tickers that share a CIK or website, directly or transitively, belong to the same issuer, which is
    identified by its smallest ticker. Each ticker is linked only to the smallest ticker with the same
    identifier, so the edge count stays linear even for a widely shared value.
    """
    listings = raw_ratings.filter(~is_blank("ticker")).withColumn(
        "ticker", clean_ticker("ticker")
    )
    identifiers = posexplode(array(*map(strip_text, IDENTIFIERS))).alias(
        "kind", "value"
    )
    ticker_ids = listings.select("ticker", identifiers).filter(has_text("value"))
    shared_ids = (
        ticker_ids.groupBy("kind", "value")
        .agg(F.min("ticker").alias("parent"), F.max("ticker").alias("last"))
        .filter(col("parent") != col("last"))
        .drop("last")
    )
    edges = join_lookup(ticker_ids, shared_ids, ["kind", "value"], "inner").filter(
        col("ticker") != col("parent")
    )

    components = find_connected_components(
        edges.select("ticker", "parent").distinct()
    ).withColumnRenamed("parent", "issuer")
    listing_counts = components.groupBy("issuer").agg(
        (count("*") + 1).alias("listings")
    )
    tickers = join_lookup(listings.select("ticker").distinct(), components, ["ticker"])
    resolved = tickers.withColumn("issuer", coalesce("issuer", "ticker"))
    return join_lookup(resolved, listing_counts, ["issuer"]).selectExpr(
        "ticker", "issuer", "coalesce(listings, 1) AS listing_count"
    )
