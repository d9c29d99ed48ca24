"""Rounds of capital calls against plain loops, and as a stream that stops and goes on."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from fundrecon.operators.rounds import call_rounds, missed_owners, placed_calls
from fundrecon.plans import inputs as I
from fundrecon.sources.store import VersionedTable
from fundrecon.sources.tables import scan_table
from fundrecon.streaming.history import TOTAL_KEYS, keep_totals, run_call_rounds, signed_totals, start_of

DAY = dt.date(2026, 1, 1)


def rounds_by_loop(calls):
    """``{(fund, first date): (last date, owners called, owners missed)}``"""
    found = {}
    for fund in {c[0] for c in calls}:
        rounds = []
        for _, owner, day, _ in sorted((c for c in calls if c[0] == fund), key=lambda c: c[2]):
            if not rounds or (day - rounds[-1][1]).days > 5:
                rounds.append([day, day, set()])
            rounds[-1][1] = day
            rounds[-1][2].add(owner)
        for n, (first, last, owners) in enumerate(rounds):
            before, after = (set().union(*(r[2] for r in some)) for some in (rounds[:n], rounds[n + 1 :]))
            found[fund, first] = (last, owners, (before & after) - owners)
    return found


def test_rounds_and_the_owners_they_missed(spark):
    rng = random.Random(6)
    # Made-up calls: most owners answer most calls.
    calls = [
        (fund, owner, DAY + dt.timedelta(30 * turn + rng.randrange(7) + fund), Decimal(-rng.randrange(1, 9)))
        for fund in range(3) for turn in range(12) for owner in range(9) if rng.random() < 0.15 * (1 + (turn + fund) % 6)
    ]
    placed = placed_calls(spark.createDataFrame(calls + calls[:20], "entity_id long, owner_id long, trade_date date, value decimal(18,2)"))
    rounds, want = call_rounds(placed), rounds_by_loop(calls)
    found = {(r.entity_id, r.first_date): (r.last_date, r.owners, r.missed) for r in rounds.collect()}
    assert found == {key: (last, len(owners), len(missed)) for key, (last, owners, missed) in want.items()}
    listed = sorted(map(tuple, missed_owners(placed, rounds).select("entity_id", "first_date", "owner_id").collect()))
    assert listed and listed == sorted((*key, owner) for key, (_, owners, missed) in want.items() if len(owners) > len(missed) for owner in missed)


def test_a_stream_of_rounds_ends_where_the_whole_history_ends(spark, small_dir, tmp_path):
    feed, stored = scan_table(spark, small_dir, "txn_feed"), scan_table(spark, small_dir, "txn_history")
    middle = feed.approxQuantile("batch_seq", [0.5], 0)[0]
    for n, some in enumerate((F.col("batch_seq") > middle, F.col("batch_seq") <= middle, F.lit(False))):
        feed.filter(some).coalesce(1).write.parquet(str(tmp_path / "landing" / f"n={n}"))
        found = run_call_rounds(spark, str(tmp_path / "landing" / "*"), stored, str(tmp_path / "state"))
    known = "txn_type in ('Contribution', 'Buy') and owner_id is not null and entity_id is not null"
    placed = placed_calls(I.current_history(spark, small_dir).filter(known))
    rows = lambda table: sorted(map(tuple, table.select("entity_id", "first_date", "last_date", "owners", "called", "missed").collect()))
    assert rows(found) == rows(call_rounds(placed))
    missed = VersionedTable(spark, str(tmp_path / "state" / "missed-owners")).read()
    assert missed.count() == found.filter("owners > missed").agg(F.sum("missed")).first()[0]


def test_a_batch_adds_to_the_totals_once_and_only_what_it_changes(spark, small_dir, tmp_path):
    feed, stored = scan_table(spark, small_dir, "txn_feed"), scan_table(spark, small_dir, "txn_history")
    start = start_of(spark, str(tmp_path), stored)
    landed, totals = (VersionedTable(spark, str(tmp_path / name)) for name in ("landed", "totals"))
    totals.commit(signed_totals(start.withColumn("sign", F.lit(1))), 0)
    write = keep_totals(start, landed, totals)
    middle = feed.approxQuantile("batch_seq", [0.5], 0)[0]
    for number, some in ((0, f"batch_seq > {middle}"), (0, f"batch_seq > {middle}"), (1, f"batch_seq <= {middle}"), (2, "true")):
        write(feed.filter(some), number)
    assert sorted(totals.versions()) == [0, 1, 2, 3]
    assert totals.read(1).count() < totals.read(0).count() / 2
    assert totals.read(3).filter("n <> 0 or value <> 0").count() == 0  # all of it was known
    added = totals.read_all().groupBy(*TOTAL_KEYS).agg(F.sum("value").alias("value"), F.sum("n").alias("n")).filter("n <> 0")
    want = signed_totals(I.current_history(spark, small_dir).withColumn("sign", F.lit(1)))
    rows = lambda table: sorted(map(tuple, table.select(*TOTAL_KEYS, "value", "n").collect()))
    assert rows(added) == rows(want)
