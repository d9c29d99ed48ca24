"""Internal rate of return from dated cash flows.

Flows are first summed per key and day in Spark (a map-side combined
aggregate), so a key's group holds at most one row per calendar day however
many transactions it has (the day also records how many flows it merged
and their signs); keys without both a negative and a positive flow return no
row, and ``flows`` counts the individual flows.  Each partition, hash-partitioned and sorted by key, is then solved with
``mapInPandas``: per key the net present value is evaluated on a dense grid of
rates in ``(-0.99, 10)``, every sign change is bracketed and refined by
bisection, and the rate is reported only when exactly one root exists.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOW, HIGH = -0.99, 10.0
GRID = 1000


def make_irr_solver(low: float = LOW, high: float = HIGH, grid: int = GRID):
    """Build ``solve(amounts, days) -> rate | None``.

    Built inside a factory so the function ships to Python workers by value
    and needs only numpy there.
    """

    def npv(rate, amounts, years):
        return float(np.sum(amounts * np.power(1.0 + rate, -years)))

    def solve(amounts, days):
        if not (np.any(amounts < 0) and np.any(amounts > 0)):
            return None
        years = (days - days.min()) / 365.0
        # grid in log(1 + r) so short and long horizons are both resolved
        log_growth = np.linspace(np.log1p(low), np.log1p(high), grid + 2)[1:-1]
        growth = np.exp(log_growth)
        with np.errstate(over="ignore", invalid="ignore"):
            values = np.exp(-np.outer(log_growth, years)) @ amounts
        signs = np.sign(values)
        exact = np.flatnonzero(signs == 0)
        nz = np.flatnonzero(signs != 0)
        changes = nz[:-1][signs[nz[:-1]] != signs[nz[1:]]]
        if len(exact) + len(changes) != 1:
            return None
        if len(exact) == 1:
            return float(growth[exact[0]] - 1.0)
        i = changes[0]
        j = nz[np.searchsorted(nz, i) + 1]
        lo, hi = growth[i] - 1.0, growth[j] - 1.0
        f_lo = npv(lo, amounts, years)
        for _ in range(200):
            mid = 0.5 * (lo + hi)
            f_mid = npv(mid, amounts, years)
            if f_mid == 0 or hi - lo < 1e-14:
                return mid
            if np.sign(f_mid) == np.sign(f_lo):
                lo, f_lo = mid, f_mid
            else:
                hi = mid
        return 0.5 * (lo + hi)

    return solve


solve_irr = make_irr_solver()


def _partition_solver(keys: list[str]):
    """Per-partition solve over rows sorted by key: groups are cut with numpy and the
    last group of each Arrow batch is carried into the next, so one Python call
    handles a whole batch instead of one call per key."""
    solve_rate = make_irr_solver()

    def run(batches):
        import numpy as _np
        import pandas as _pd

        def solve_groups(pdf, keep_tail):
            k = pdf[keys].to_numpy(dtype="int64")
            amounts = pdf["amount"].to_numpy(dtype="float64")
            days = pdf["day"].to_numpy(dtype="int64")
            counts = pdf["n"].to_numpy(dtype="int64")
            has_neg = pdf["has_neg"].to_numpy(dtype=bool)
            has_pos = pdf["has_pos"].to_numpy(dtype=bool)
            change = _np.flatnonzero(_np.any(k[1:] != k[:-1], axis=1)) + 1
            starts = _np.concatenate([[0], change])
            ends = _np.concatenate([change, [len(pdf)]])
            if keep_tail:
                starts, ends, tail = starts[:-1], ends[:-1], pdf.iloc[starts[-1]:]
            else:
                tail = None
            rows = {c: [] for c in [*keys, "flows", "irr"]}
            for a, b in zip(starts, ends):
                if not (has_neg[a:b].any() and has_pos[a:b].any()):
                    continue
                for i, c in enumerate(keys):
                    rows[c].append(int(k[a, i]))
                rows["flows"].append(int(counts[a:b].sum()))
                rate = solve_rate(amounts[a:b], days[a:b])
                rows["irr"].append(_np.nan if rate is None else rate)
            return _pd.DataFrame(rows), tail

        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = _pd.concat([carry, pdf], ignore_index=True)
            if len(pdf) == 0:
                continue
            out, carry = solve_groups(pdf, keep_tail=True)
            if len(out):
                yield out
        if carry is not None and len(carry):
            out, _ = solve_groups(carry.reset_index(drop=True), keep_tail=False)
            if len(out):
                yield out

    return run


def daily_flows(flows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and ``flow_date``: the summed amount, the number of flows and whether any
    flow was negative or positive; the day becomes an integer day number."""
    return flows.groupBy(*keys, "flow_date").agg(
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.col("amount") < 0).alias("has_neg"),
        F.bool_or(F.col("amount") > 0).alias("has_pos"),
    ).select(
        *keys,
        F.unix_date("flow_date").alias("day"),
        F.col("amount").cast("double").alias("amount"),
        "n",
        "has_neg",
        "has_pos",
    )


def irr_by_key(flows: DataFrame, keys: list[str], key_types: str) -> DataFrame:
    """``keys``, ``flows`` (number of flows) and ``irr`` per key with a negative and a positive flow.

    ``flows`` has ``keys``, ``flow_date`` and ``amount``, one row per cash flow.
    """
    return irr_of_daily(daily_flows(flows, keys), keys, key_types)


def irr_of_daily(per_day: DataFrame, keys: list[str], key_types: str) -> DataFrame:
    """:func:`irr_by_key` over flows already summed per key and day (see :func:`daily_flows`);
    the same key and day may appear more than once."""
    # The solve is CPU-bound Python while its input is small, so adaptive
    # execution would merge it into very few tasks; an explicit partition
    # count (which it keeps) spreads the keys over every core.
    spark = per_day.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = f"{key_types}, flows bigint, irr double"
    ordered = per_day.repartition(parts, *keys).sortWithinPartitions(*keys, "day")
    return ordered.mapInPandas(_partition_solver(keys), schema=schema)
