"""Reconciliation breaks: where the ledger, the holdings and the transactions disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.functions.unicode import fund_name_norm
from fundrecon.operators import holdings as H
from fundrecon.operators import ledger as L
from fundrecon.plans import inputs as I
from fundrecon.plans.ledger import SUBSCRIPTION_DATES_CTE
from fundrecon.plans.sql_common import CHILDREN_CTE, HISTORY_CTE, LEDGER_CTE, activity_cte, latest_children_cte
from fundrecon.schemas import MONEY

POSITION = ["owner_id", "entity_id"]


def _sum0(c):
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _ledger_positions(led: DataFrame) -> DataFrame:
    return led.filter(F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull())


def _ledger_commitments(led: DataFrame) -> DataFrame:
    """Per identified position: sum of New Pos and Buy commitments (0 if none)."""
    return _ledger_positions(led).groupBy(*POSITION).agg(
        _sum0(F.when(F.col("txn_type").isin("New Pos", "Buy"), F.col("original_commitment"))).alias(
            "ledger_commitment"
        )
    )


def holdings_without_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Latest holdings rows whose position has no ledger row."""
    h = H.identified(I.latest_holdings(spark, folder))
    led = _ledger_positions(I.conformed_ledger(spark, folder)).select(*POSITION)
    return h.join(led, POSITION, "left_anti").select("doc_id", "pos", *POSITION, "security_name", "market_value")


_BASE = f"{CHILDREN_CTE}, {latest_children_cte()}, {LEDGER_CTE}"
HOLDINGS_WITHOUT_LEDGER_SQL = f"""WITH {_BASE}
SELECT doc_id, pos, owner_id, entity_id, security_name, market_value FROM holdings h
WHERE owner_id IS NOT NULL AND entity_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.owner_id = h.owner_id AND l.entity_id = h.entity_id)"""


def ledger_without_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Identified ledger positions missing from the latest holdings snapshot."""
    led = _ledger_positions(I.conformed_ledger(spark, folder))
    per = led.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.min(F.struct("sheet", "row_seq")).alias("_first"),
    )
    h = H.identified(I.latest_holdings(spark, folder)).select(*POSITION)
    return per.join(h, POSITION, "left_anti").select(
        *POSITION,
        "ledger_rows",
        F.col("_first.sheet").alias("first_sheet"),
        F.col("_first.row_seq").alias("first_row_seq"),
    )


LEDGER_WITHOUT_HOLDINGS_SQL = f"""WITH {_BASE}
SELECT owner_id, entity_id, count(*) AS ledger_rows, CAST(arg_min(sheet, (sheet, row_seq)) AS INTEGER) AS first_sheet,
  arg_min(row_seq, (sheet, row_seq)) AS first_row_seq
FROM ledger l WHERE owner_id IS NOT NULL AND entity_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM holdings h WHERE l.owner_id = h.owner_id AND l.entity_id = h.entity_id)
GROUP BY owner_id, entity_id"""


def transactions_without_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Positions with transaction activity but no ledger row."""
    act = I.activity(spark, folder)
    led = _ledger_positions(I.conformed_ledger(spark, folder)).select(*POSITION)
    return act.join(led, POSITION, "left_anti").select(
        *POSITION, "contribution", "distribution", "last_buy_date", "last_sell_date"
    )


TRANSACTIONS_WITHOUT_LEDGER_SQL = f"""WITH {HISTORY_CTE}, {activity_cte()}, {LEDGER_CTE}
SELECT owner_id, entity_id, contribution, distribution, last_buy_date, last_sell_date FROM activity a
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.owner_id = a.owner_id AND l.entity_id = a.entity_id)"""


def contribution_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Positions whose reported contributions differ from netted calls plus pre-transfer calls."""
    h = H.identified(I.latest_holdings(spark, folder))
    platform = h.groupBy(*POSITION).agg(_sum0("total_contributions").alias("platform_contributions"))
    act = I.activity(spark, folder).select(*POSITION, (F.col("contribution") + F.col("buy")).alias("_netted"))
    adj = (
        I.adjustments(spark, folder)
        .filter(F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull())
        .groupBy(*POSITION)
        .agg(F.sum("prior_calls").alias("_prior"))
    )
    out = platform.join(act, POSITION, "left").join(adj, POSITION, "left")
    out = out.select(
        *POSITION,
        "platform_contributions",
        F.coalesce("_netted", F.lit(0)).cast(MONEY).alias("netted_contributions"),
        F.coalesce("_prior", F.lit(0)).cast(MONEY).alias("prior_calls"),
    ).withColumn(
        "difference",
        (F.col("platform_contributions") - F.col("netted_contributions") - F.col("prior_calls")).cast(MONEY),
    )
    return out.filter(F.col("difference") != 0)


CONTRIBUTION_BREAKS_SQL = f"""WITH {HISTORY_CTE}, {activity_cte()}, {CHILDREN_CTE}, {latest_children_cte()},
p AS (SELECT owner_id, entity_id, CAST(coalesce(sum(total_contributions), 0) AS DECIMAL(18,2)) AS platform_contributions
      FROM holdings WHERE owner_id IS NOT NULL AND entity_id IS NOT NULL GROUP BY ALL),
t AS (SELECT owner_id, entity_id, sum(prior_calls) AS pc FROM transfer_adjustments GROUP BY ALL),
j AS (SELECT p.owner_id, p.entity_id, p.platform_contributions,
        CAST(coalesce(a.contribution + a.buy, 0) AS DECIMAL(18,2)) AS netted_contributions,
        CAST(coalesce(t.pc, 0) AS DECIMAL(18,2)) AS prior_calls
      FROM p LEFT JOIN activity a ON p.owner_id = a.owner_id AND p.entity_id = a.entity_id
      LEFT JOIN t ON p.owner_id = t.owner_id AND p.entity_id = t.entity_id)
SELECT *, CAST(platform_contributions - netted_contributions - prior_calls AS DECIMAL(18,2)) AS difference
FROM j WHERE platform_contributions - netted_contributions - prior_calls <> 0"""


def unfunded_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Reported unfunded commitment against one computed from ledger commitments, per holdings row."""
    h = H.identified(I.latest_holdings(spark, folder))
    commits = _ledger_commitments(I.conformed_ledger(spark, folder))
    j = h.join(commits, POSITION, "inner")
    computed = (
        F.col("ledger_commitment")
        - F.coalesce("total_contributions", F.lit(0))
        + F.coalesce("capital_returned", F.lit(0))
    ).cast(MONEY)
    return j.select(
        "doc_id",
        "pos",
        *POSITION,
        "reported_unfunded",
        "ledger_commitment",
        computed.alias("computed_unfunded"),
    ).withColumn("difference", (F.col("reported_unfunded") - F.col("computed_unfunded")).cast(MONEY))


_COMMITS_CTE = """
commits AS (SELECT owner_id, entity_id,
  CAST(coalesce(sum(CASE WHEN txn_type IN ('New Pos', 'Buy') THEN original_commitment END), 0) AS DECIMAL(18,2))
    AS ledger_commitment
  FROM ledger WHERE owner_id IS NOT NULL AND entity_id IS NOT NULL GROUP BY ALL)"""
UNFUNDED_BREAKS_SQL = f"""WITH {_BASE}, {_COMMITS_CTE}
SELECT h.doc_id, h.pos, h.owner_id, h.entity_id, h.reported_unfunded, c.ledger_commitment,
  CAST(c.ledger_commitment - coalesce(h.total_contributions, 0) + coalesce(h.capital_returned, 0) AS DECIMAL(18,2))
    AS computed_unfunded,
  CAST(h.reported_unfunded - (c.ledger_commitment - coalesce(h.total_contributions, 0) + coalesce(h.capital_returned, 0))
    AS DECIMAL(18,2)) AS difference
FROM holdings h JOIN commits c ON h.owner_id = c.owner_id AND h.entity_id = c.entity_id"""


def commitment_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Positions whose ledger commitments do not add up to the platform's total commitment."""
    h = H.identified(I.latest_holdings(spark, folder))
    platform = h.groupBy(*POSITION).agg(_sum0("total_commitments").alias("platform_commitment"))
    commits = _ledger_commitments(I.conformed_ledger(spark, folder))
    out = commits.join(platform, POSITION, "inner").withColumn(
        "difference", (F.col("platform_commitment") - F.col("ledger_commitment")).cast(MONEY)
    )
    return out.filter(F.col("difference") != 0).select(
        *POSITION, "ledger_commitment", "platform_commitment", "difference"
    )


COMMITMENT_BREAKS_SQL = f"""WITH {_BASE}, {_COMMITS_CTE},
p AS (SELECT owner_id, entity_id, CAST(coalesce(sum(total_commitments), 0) AS DECIMAL(18,2)) AS platform_commitment
      FROM holdings WHERE owner_id IS NOT NULL AND entity_id IS NOT NULL GROUP BY ALL)
SELECT c.owner_id, c.entity_id, c.ledger_commitment, p.platform_commitment,
  CAST(p.platform_commitment - c.ledger_commitment AS DECIMAL(18,2)) AS difference
FROM commits c JOIN p ON c.owner_id = p.owner_id AND c.entity_id = p.entity_id
WHERE p.platform_commitment <> c.ledger_commitment"""


def transfer_positions_missing_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Positions with a transfer in or corporate action but no transfer adjustment entered."""
    act = I.activity(spark, folder).filter(F.col("transfer_marker").isNotNull())
    adj = I.adjustments(spark, folder).filter(F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull())
    return act.join(adj.select(*POSITION), POSITION, "left_anti").select(
        *POSITION, "transfer_marker", "transfer_in", "corporate_action"
    )


TRANSFER_POSITIONS_MISSING_ADJUSTMENT_SQL = f"""WITH {HISTORY_CTE}, {activity_cte()}
SELECT owner_id, entity_id, transfer_marker, transfer_in, corporate_action FROM activity a
WHERE transfer_marker IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM transfer_adjustments t WHERE t.owner_id = a.owner_id AND t.entity_id = a.entity_id)"""


def pending_fund_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate platform entity IDs for pending rows, by normalised fund name."""
    pending = I.conformed_ledger(spark, folder).filter(F.col("pending") & F.col("investment").isNotNull())
    forms = (
        pending.select(fund_name_norm(F.col("investment")).alias("investment_norm"))
        .filter(F.col("investment_norm") != "")
        .groupBy("investment_norm")
        .agg(F.count(F.lit(1)).alias("pending_rows"))
    )
    h = I.latest_holdings(spark, folder).filter(F.col("entity_id").isNotNull())
    named = h.select(fund_name_norm(F.col("security_name")).alias("investment_norm"), *POSITION)
    per_entity = named.groupBy("investment_norm", "entity_id").agg(F.count_distinct("owner_id").alias("holders"))
    return forms.join(per_entity, "investment_norm", "inner").select(
        "investment_norm", "entity_id", "pending_rows", "holders"
    )


def vintage_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Commitments, paid-in, distributions and value by the year each position was subscribed."""
    h = H.identified(I.latest_holdings(spark, folder))
    per = h.groupBy(*POSITION).agg(
        _sum0("total_commitments").alias("_c"),
        _sum0("total_contributions").alias("_p"),
        _sum0("capital_returned").alias("_d"),
        _sum0("market_value").alias("_n"),
    )
    subs = L.subscription_dates(I.conformed_ledger(spark, folder)).filter(F.col("owner_id").isNotNull())
    j = per.join(subs.select(*POSITION, "subscription_date"), POSITION, "left")
    return j.groupBy(F.year("subscription_date").cast("int").alias("vintage")).agg(
        F.count(F.lit(1)).alias("positions"),
        _sum0("_c").alias("commitment"),
        _sum0("_p").alias("paid_in"),
        _sum0("_d").alias("distributed"),
        _sum0("_n").alias("nav"),
    )


VINTAGE_YEAR_SUMMARY_SQL = f"""WITH {_BASE}, {SUBSCRIPTION_DATES_CTE},
per AS (SELECT owner_id, entity_id, coalesce(sum(total_commitments), 0) AS c, coalesce(sum(total_contributions), 0) AS p,
          coalesce(sum(capital_returned), 0) AS d, coalesce(sum(market_value), 0) AS n
        FROM holdings WHERE owner_id IS NOT NULL AND entity_id IS NOT NULL GROUP BY ALL)
SELECT CAST(year(s.subscription_date) AS INTEGER) AS vintage, count(*) AS positions,
  CAST(sum(c) AS DECIMAL(18,2)) AS commitment, CAST(sum(p) AS DECIMAL(18,2)) AS paid_in,
  CAST(sum(d) AS DECIMAL(18,2)) AS distributed, CAST(sum(n) AS DECIMAL(18,2)) AS nav
FROM per LEFT JOIN (SELECT * FROM subscriptions WHERE owner_id IS NOT NULL) s
  ON per.owner_id = s.owner_id AND per.entity_id = s.entity_id
GROUP BY 1"""
