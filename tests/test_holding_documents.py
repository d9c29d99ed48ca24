"""Holdings responses of unexpected shape; all bodies are made up for the tests."""

import datetime as dt
import json

from fundrecon.operators import holdings as H

DAY = dt.date(2026, 12, 31)
CHILD = {"name": "Fund", "columns": {"value": 5, "direct_owner_id": 1, "node_id": "2"}}


def result(children, **extra):
    return json.dumps({"meta": {}, "data": {"attributes": {"total": {"children": children}}}} | extra)


def documents(spark, bodies, day=DAY):
    return spark.createDataFrame([(i, day, b) for i, b in enumerate(bodies)], "doc_id long, snapshot_date date, body string")


def test_kinds_follow_the_document_and_not_its_types(spark):
    cases = [
        (result([CHILD, CHILD]), "result", 2),
        (result([CHILD], meta=None), "result", 1),
        (result([3, CHILD, "x"]), "result", 3),
        ('{"meta": 1, "data": {"attributes": {"total": {}}}}', "result", 0),
        ('{"data": {"type": "jobs", "attributes": {"status": "done"}}}', "status", None),
        ("[]", "other", None),
        ('"x"', "other", None),
        ('{"data": [1]}', "other", None),
        ('{"meta": {}, "data": {"attributes": {"total": 4}}}', "other", None),
        ('{"a": 1} tail', "unparseable", None),
        ('{"a": 1}, {"b": 2}', "unparseable", None),
        (result([CHILD])[:-3], "unparseable", None),
        ("", "unparseable", None),
        (None, "unparseable", None),
    ]
    rows = {r.doc_id: r for r in H.document_audit(documents(spark, [c[0] for c in cases])).collect()}
    for i, (body, kind, children) in enumerate(cases):
        assert (rows[i].kind, rows[i].children) == (kind, children), body
    assert rows[4].job_status == "done"


def test_an_odd_child_costs_only_itself(spark):
    rows = H.flatten_holdings(documents(spark, [result([3, CHILD, None, CHILD, "last"], meta=None)])).orderBy("pos").collect()
    assert [(r.pos, r.security_name, r.owner_id, r.entity_id) for r in rows] == [
        (0, "", None, None), (1, "Fund", 1, 2), (2, "", None, None), (3, "Fund", 1, 2)
    ]


def test_a_repeated_key_keeps_all_children_and_its_last_value(spark):
    twice = '{"name": "A", "name": "B", "columns": {"value": 1}, "columns": {"value": 2, "node_id": 3, "value": 4}}'
    body = result([CHILD, "here", CHILD]).replace('"here"', twice)
    docs = documents(spark, [body])
    assert H.document_audit(docs).first().children == 3
    rows = H.flatten_holdings(docs).orderBy("pos").collect()
    assert [(r.security_name, r.market_value, r.entity_id) for r in rows] == [("Fund", 5, 2), ("B", 4, 3)]


def test_a_large_body_keeps_all_children(spark):
    n = 60_000
    body = result([{"name": "Fund " + "x" * 300, "columns": {"value": 5, "direct_owner_id": i, "node_id": "2"}} for i in range(n)])
    docs = documents(spark, [body])
    assert H.document_audit(docs).first().children == n
    assert H.flatten_holdings(docs).agg({"owner_id": "sum"}).first()[0] == (n - 1) * (n - 2) // 2


def test_a_date_with_only_a_dropped_child_ends_a_run(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    bodies = [result([CHILD, CHILD]), result([CHILD]), result([CHILD, CHILD])]
    docs = spark.createDataFrame([(i, d, b) for i, (d, b) in enumerate(zip(days, bodies))], "doc_id long, snapshot_date date, body string")
    runs = H.history_intervals(H.flatten_holdings(docs, keep=["doc_id", "snapshot_date"]), H.result_dates(docs))
    assert sorted((r.valid_from, r.valid_to) for r in runs.select("valid_from", "valid_to").na.fill("").collect()) == [(days[0], days[1]), (days[2], None)]
