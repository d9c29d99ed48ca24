import random
import re

from pyspark.sql import functions as F

from fundrecon.llm.sanitisation import PATTERNS, find_personal_data, sanitise

SCHEMA = "doc_id long, text string, spans int, _key string, kind string"

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                out.append((kind, m.start(), m.end()))
    return out


def test_direct_identifiers_match_the_plain_patterns(spark):
    # Made-up identifiers, glued together at random.
    rng = random.Random(2)
    parts = ["a@b.c", "x.y@mail7.example.com", "@", "_", ".", "..", "-", " ", "é", "🙂", "\n", "1.2.3.4", "256.1.1.1", "007.0.0.255", "4111 1111 1111 1111", "4111111111111112", "+49 (30) 555-0199", "+1 ", "12", "4", "(", "k"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(4000)]
    texts += [None, "", "9" * 900, "a" * 900 + "@", "a." * 500 + "@", "1 " * 500, "+1" + "(" * 500, "x@y" + ".z" * 500]
    docs = spark.createDataFrame([(i, t, 0, "", "") for i, t in enumerate(texts)], SCHEMA)
    for r in find_personal_data(docs, hidden_bits=0).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in PATTERNS] == expected_spans(texts[r.doc_id]), texts[r.doc_id][:200]


def test_long_runs_take_neither_time_nor_stack(spark):
    texts = ["9" * 200_000, "a" * 200_000 + "@", "1 " * 100_000, "+1" + "(" * 100_000, "x@y" + ".z" * 100_000]
    docs = spark.createDataFrame([(i, t, 0, "", "") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs, hidden_bits=0).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [], 4: [("email", 0, 200_003)]}


def test_words_that_reveal_an_entity_are_masked_everywhere(spark):
    # Made-up person and address.
    texts = [f"note {w} from Quillfeather at q7@mail.example.org about {w}s" for w in ("tax", "rent", "law", "food")]
    texts += ["Later QUILLFEATHER went home about noon", "about that note from home"] + [f"note {i} from home at noon about nothing" for i in range(60)]
    texts += ["copied Onlyhere text r@mail.example.org"] * 9
    docs = spark.createDataFrame([(i, t, 0, "", "") for i, t in enumerate(texts)], SCHEMA)
    cleaned = sanitise(docs)
    assert cleaned.columns == docs.columns
    rows = {r.doc_id: r.text for r in cleaned.collect()}
    assert rows[0] == "note tax from <term> at <email> about taxs"
    assert rows[4] == "Later <term> went home about noon" and rows[5] == texts[5]
    assert rows[len(texts) - 1] == "copied Onlyhere text <email>"


def test_secrets_and_the_words_that_announce_them_are_masked(spark):
    # Made-up keys.
    texts = [f'text {w} passkey = "{w}{i}a8bbeeb08a385de42c3ee7{i}" goes on' for i, w in enumerate(("x", "Y", "z"))]
    texts += [f"text goes on with number {i:030d} and word {'abcdefghij' * 3}" for i in range(40)]
    rows = {r.doc_id: r.text for r in sanitise(spark.createDataFrame([(i, t, 0, "", "") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [rows[i] for i in range(3)] == [f'text {w} <term> = "<secret>" goes on' for w in "xYz"]
    assert all(rows[i] == texts[i] for i in range(3, len(texts)))


def test_no_python_runs_on_the_executors(spark):
    docs = spark.createDataFrame([(1, "a@b.c", 0, "", "")], SCHEMA)
    plan = find_personal_data(docs)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan) and list(PATTERNS) == list(PLAIN)


def test_empty_tables_and_null_texts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_personal_data(empty).count() == 0
    assert sanitise(empty.union(spark.createDataFrame([(None, None, None, None, None)], SCHEMA))).select(F.col("text")).collect()[0].text is None
