"""Jobs that follow offers through their repeated captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import BUSINESS_COLUMNS_WITHOUT_PRICE
from kerbside.functions import sqltext as q
from kerbside.functions.columns import to_number
from kerbside.functions.ranking import with_positions, with_previous
from kerbside.session import checkpoint
from kerbside.sources.tables import read_listings

# Captures of one offer are compared day by day, so that one with very many
# captures is spread over tasks.
DAY_SECONDS = 86_400


def offer_id(columns: tuple[str, ...] = BUSINESS_COLUMNS_WITHOUT_PRICE) -> list:
    """Two hashes that tell offers apart by their raw texts; missing texts equal
    each other and nothing else."""
    missing = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    return [F.xxhash64(missing, *columns).alias("offer_a"), F.xxhash64(F.lit(1), missing, *columns).alias("offer_b")]


def offer_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture at which an offer's price differs from the capture before.

    Captures are one offer if all business columns but the price are equal.
    They are taken in order of scraped_at, then row_id; those without a readable
    price are passed over."""
    captures = read_listings(spark, data_dir).select(*offer_id(), "row_id", "scraped_at", to_number("price_in_euro").alias("price"))
    offer, order = ["offer_a", "offer_b"], ["scraped_at", "row_id"]
    day = F.floor(F.unix_seconds("scraped_at") / DAY_SECONDS)
    followed = with_previous(captures.where("price IS NOT NULL"), offer, order, ["row_id", "price"], day)
    changes = checkpoint(followed.where("price != previous_price"))
    numbered = with_positions(changes, offer, order, day, "change_number")
    old, new = F.col("previous_price"), F.col("price")
    return numbered.select(
        "row_id",
        "previous_row_id",
        "scraped_at",
        old.alias("old_price"),
        new.alias("new_price"),
        F.try_divide(100 * (new - old), old).alias("change_pct"),
        F.col("change_number").cast("int"),
    )


_OFFER = ", ".join(BUSINESS_COLUMNS_WITHOUT_PRICE)
OFFER_PRICE_CHANGES_SQL = f"""
WITH c AS (SELECT *, {q.num('price_in_euro')} AS price FROM listings),
p AS (SELECT {_OFFER}, row_id, scraped_at, price,
    lag(row_id) OVER w AS previous_row_id, lag(price) OVER w AS old_price
  FROM c WHERE price IS NOT NULL WINDOW w AS (PARTITION BY {_OFFER} ORDER BY scraped_at, row_id))
SELECT row_id, previous_row_id, scraped_at, old_price, price AS new_price,
  CASE WHEN old_price <> 0 THEN 100 * (price - old_price) / old_price END AS change_pct,
  (row_number() OVER (PARTITION BY {_OFFER} ORDER BY scraped_at, row_id))::INTEGER AS change_number
FROM p WHERE price <> old_price
"""
