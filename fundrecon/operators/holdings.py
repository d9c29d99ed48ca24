"""Holdings responses: classify, flatten and select snapshots.

A result body is ``{"meta": ..., "data": {"attributes": {"total":
{"children": [...]}}}}``; job-status bodies and truncated text sit between
results.  Bodies are classified and parsed in place, so the work is a narrow
map over documents with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrecon.functions import parse_id
from fundrecon.schemas import MONEY

_BODY = "data struct<type string, attributes struct<status string, total map<string,string>>>"
# Stands behind the body when it is read, so text after a complete document shows.
_END = "end of body"

# Money fields of a child's ``columns`` object and the names we give them.
MONEY_FIELDS = [
    ("cost_basis", "cost_value"),
    ("value", "market_value"),
    ("unfunded_commitment", "reported_unfunded"),
    ("total_commitments", "total_commitments"),
    ("fund_contributions", "total_contributions"),
    ("fund_distributions", "capital_returned"),
]
TEXT_FIELDS = [("position", "position_owner"), ("ownership_type", "ownership_type")]

HOLDING_COLUMNS = (
    ["security_name"]
    + [n for _, n in TEXT_FIELDS]
    + [n for _, n in MONEY_FIELDS]
    + ["owner_id", "entity_id"]
)


def _entry(m: Column, key: str) -> Column:
    """The last entry of a JSON object under ``key``, as JSON readers take it; null if there is none."""
    return F.try_element_at(F.filter(F.map_entries(m), lambda e: e["key"] == key), F.lit(-1))


def parse_bodies(docs: DataFrame) -> DataFrame:
    """Add ``kind`` (result, status, unparseable or other), ``job_status`` and ``_children``.

    Values are read as text and typed one by one later, so neither an unexpected value nor a repeated
    key nor the size of a body loses the document.  ``_children`` holds each child's JSON text, null
    for other kinds.
    """
    values = F.from_json(F.concat(F.lit("["), "body", F.lit(f', "{_END}"]')), "array<string>")
    whole = F.coalesce((F.size(values) == 2) & (F.try_element_at(values, F.lit(2)) == _END), F.lit(False))
    data = F.from_json("body", _BODY)["data"]
    total = data["attributes"]["total"]
    has_meta = F.coalesce(F.array_contains(F.json_object_keys("body"), "meta"), F.lit(False))
    kind = (
        F.when(~whole, "unparseable")
        .when(has_meta & total.isNotNull(), "result")
        .when(data["type"] == "jobs", "status")
        .otherwise("other")
    )
    parsed = docs.withColumn("kind", kind)
    children = F.from_json(_entry(total, "children")["value"], "array<string>")
    return parsed.withColumns(
        {
            "job_status": F.when(F.col("kind") == "status", data["attributes"]["status"]),
            "_children": F.when(F.col("kind") == "result", children),
        }
    )


def document_audit(docs: DataFrame) -> DataFrame:
    """Every response with its kind, job status and child count."""
    p = parse_bodies(docs)
    return p.select(
        "doc_id",
        "snapshot_date",
        "kind",
        "job_status",
        F.when(F.col("kind") == "result", F.when(F.col("_children").isNull(), 0).otherwise(F.size("_children"))).alias("children"),
    )


def select_result_payloads(docs: DataFrame) -> DataFrame:
    """Keep result documents; job-status, error and unparseable bodies are skipped."""
    return parse_bodies(docs).filter(F.col("kind") == "result")


def _text(m: Column, key: str) -> Column:
    # absent key gives '', an explicit JSON null stays null
    entry = _entry(m, key)
    return F.when(entry.isNotNull(), entry["value"]).otherwise(F.lit(""))


def _money(m: Column, key: str) -> Column:
    # absent key gives 0, JSON null gives null, a number is read at cents
    entry = _entry(m, key)
    return F.when(entry.isNotNull(), entry["value"].try_cast(MONEY)).otherwise(F.lit(0).cast(MONEY))


def flatten_holdings(docs: DataFrame, drop_last: bool = True, keep: list[str] | None = None) -> DataFrame:
    """One typed row per child of every result document.

    ``pos`` is the 0-based child index.  With ``drop_last`` the last child of
    each document is removed whatever it holds (the platform appends a cash
    line to many results).  ``keep`` lists document columns to carry along.
    """
    keep = keep or ["doc_id"]
    results = select_result_payloads(docs)
    # cut before exploding: a row per child must not carry the document's other children
    children = F.col("_children")
    if drop_last:
        children = F.slice(children, F.lit(1), F.greatest(F.size(children) - 1, F.lit(0)))
    exploded = results.select(*keep, F.posexplode(children).alias("pos", "_text"))
    # a child that is no object reads as one without any key
    none = F.create_map().cast("map<string,string>")
    child = F.col("_child")
    read = exploded.withColumn("_child", F.coalesce(F.from_json("_text", "map<string,string>"), none))
    typed = read.withColumn("_cols", F.coalesce(F.from_json(_entry(child, "columns")["value"], "map<string,string>"), none))
    m = F.col("_cols")
    return typed.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        _text(child, "name").alias("security_name"),
        *[_text(m, k).alias(n) for k, n in TEXT_FIELDS],
        *[_money(m, k).alias(n) for k, n in MONEY_FIELDS],
        parse_id(_entry(m, "direct_owner_id")["value"]).alias("owner_id"),
        parse_id(_entry(m, "node_id")["value"]).alias("entity_id"),
    )


def newest_snapshot(docs: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Documents of the newest snapshot date within ``[as_of - days, as_of]`` that holds a result.

    Only the date probe parses the bodies (a one-row aggregate, broadcast back);
    the documents returned are unparsed and of every kind, so a following
    :func:`flatten_holdings` parses each body once more and keeps the results.
    """
    lo, hi = F.date_sub(F.lit(as_of), days), F.lit(as_of)
    window = docs.filter(F.col("snapshot_date").between(lo, hi))
    newest = parse_bodies(window).filter(F.col("kind") == "result").agg(F.max("snapshot_date").alias("_newest"))
    return (
        window.join(F.broadcast(newest), F.col("snapshot_date") == F.col("_newest"), "inner")
        .select(*docs.columns)
    )


def latest_holdings(docs: DataFrame, as_of: dt.date, days: int = 7, drop_last: bool = True) -> DataFrame:
    """Flattened children of the newest snapshot in the look-back window."""
    return flatten_holdings(newest_snapshot(docs, as_of, days), drop_last=drop_last)


def identified(h: DataFrame) -> DataFrame:
    """Rows whose owner and entity IDs are both known."""
    return h.filter(F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull())


def pick_latest_child(children: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Top-1 child per key by ``order`` (a window with a partial group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return children.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


MERGED_COLUMNS = [
    "owner_id",
    "entity_id",
    "last_seen",
    "security_name",
    "market_value",
    "total_commitments",
    "total_contributions",
    "capital_returned",
    "reported_unfunded",
]


def merge_latest(stored: DataFrame | None, children: DataFrame) -> DataFrame:
    """Merge snapshot children into a table of each position's newest figures.

    ``children`` carry ``snapshot_date``, ``doc_id`` and ``pos``.  The newest
    snapshot wins, then the larger doc_id and pos.  The stored rows keep the
    same three ordering columns, so merging snapshot by snapshot, all at once
    or again gives the same table.
    """
    incoming = identified(children).select(
        *MERGED_COLUMNS[:2],
        F.col("snapshot_date").alias("last_seen"),
        *MERGED_COLUMNS[3:],
        "doc_id",
        "pos",
    )
    rows = incoming if stored is None else stored.unionByName(incoming)
    order = [F.col("last_seen").desc(), F.col("doc_id").desc(), F.col("pos").desc()]
    return pick_latest_child(rows, ["owner_id", "entity_id"], order)


def snapshot_states(children: DataFrame) -> DataFrame:
    """Per snapshot date and position, the child of the largest doc_id, then pos."""
    ident = identified(children)
    order = [F.col("doc_id").desc(), F.col("pos").desc()]
    return pick_latest_child(ident, ["snapshot_date", "owner_id", "entity_id"], order)


STATE_COLUMNS = ["market_value", "total_contributions", "capital_returned", "total_commitments"]


def result_dates(docs: DataFrame) -> DataFrame:
    """The snapshot dates that have a result document, whatever it holds."""
    return select_result_payloads(docs).select("snapshot_date").distinct()


def history_intervals(children: DataFrame, dates: DataFrame) -> DataFrame:
    """Validity intervals of each position's reported figures across snapshots.

    A run is a maximal stretch of consecutive snapshot dates (among ``dates``,
    see :func:`result_dates`) in which the position is present with an unchanged state.
    ``valid_to`` is the next snapshot date after the run, null at the newest.
    Snapshot dates are numbered by a window over the distinct dates (one row
    per date); the runs are gaps-and-islands per position.
    """
    numbered = dates.withColumn("_idx", F.row_number().over(Window.orderBy("snapshot_date")))
    states = snapshot_states(children).join(F.broadcast(numbered), "snapshot_date")
    w = Window.partitionBy("owner_id", "entity_id").orderBy("_idx")
    prev_same = F.lit(True)
    for c in STATE_COLUMNS:
        prev_same = prev_same & F.lag(c).over(w).eqNullSafe(F.col(c))
    starts = (F.lag("_idx").over(w) != F.col("_idx") - 1) | F.lag("_idx").over(w).isNull() | ~prev_same
    runs = states.withColumn("_start", starts.cast("int")).withColumn("_run", F.sum("_start").over(w))
    per_run = runs.groupBy("owner_id", "entity_id", "_run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("_idx").alias("_last"),
        *[F.first(c).alias(c) for c in STATE_COLUMNS],
    )
    nxt = numbered.select(F.col("_idx").alias("_next_idx"), F.col("snapshot_date").alias("valid_to"))
    out = per_run.join(F.broadcast(nxt), per_run["_last"] + 1 == nxt["_next_idx"], "left")
    return out.select("owner_id", "entity_id", "valid_from", "valid_to", *STATE_COLUMNS)
