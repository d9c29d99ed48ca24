"""Which days, postings and transactions the landed extracts lack.

An extract is all rows of one ``batch_seq``, its date as yyyymmdd, and covers what was posted on that day
and the ``days`` days before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def extract_contents(feed: DataFrame, days: int = 5) -> DataFrame:
    """``day``, ``txn_id`` and ``delivered``: what each day's extract held, or had to hold.

    A transaction that an earlier extract delivered is expected in every extract that covers its posted
    date.  Days without an extract have expectations too.
    """
    day = F.try_to_date(F.col("batch_seq").cast("string"), "yyyyMMdd")
    # Longer and shorter numbers are no dates.
    day = F.when(F.col("batch_seq").between(10_000_000, 99_999_999), day)
    rows = feed.select("txn_id", day.alias("sent"), F.to_date("posted_date").alias("posted")).filter("sent is not null").distinct()
    since, until = F.greatest("posted", F.date_add("sent", 1)), F.date_add("posted", days)
    expected = rows.filter(F.col("posted").isNotNull() & (since <= until)).select("txn_id", F.explode(F.sequence(since, until)).alias("day"), F.lit(False).alias("delivered"))
    held = rows.select("txn_id", F.col("sent").alias("day"), F.lit(True).alias("delivered"))
    return held.unionByName(expected).groupBy("day", "txn_id").agg(F.max("delivered").alias("delivered"))


def completeness(contents: DataFrame, days: int = 5) -> DataFrame:
    """One row per calendar day between the first and the last extract; see :func:`extract_contents`."""
    counts = contents.groupBy("day").agg(F.count_if("delivered").alias("transactions"), F.count_if(~F.col("delivered")).alias("missing"))
    landed = counts.filter("transactions > 0")
    calendar = landed.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a is not null")
    calendar = calendar.select(F.explode(F.sequence("a", "b")).alias("day"))
    ahead = Window.orderBy("day").rowsBetween(0, days)  # one row a day
    return calendar.join(landed, "day", "left").select(
        "day",
        F.col("transactions").isNotNull().alias("landed"),
        F.coalesce("transactions", F.lit(0)).alias("transactions"),
        F.col("missing").alias("vanished"),
        (F.count("transactions").over(ahead) == 0).alias("undelivered"),
    )
