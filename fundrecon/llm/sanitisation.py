"""Personal data: patterns for direct identifiers, and words that give the persons behind them away.

Emails, IP addresses, card numbers and phone numbers are found by pattern, and secrets such as access
keys by their form.  They are the protected entities.  Corpus statistics then measure how much a word
that stands near an entity tells about it: the bits of the entity's information that are still hidden from
someone who knows the word.  Where few are left, the word would reveal the entity wherever it stands, so
it is masked in every document.  Words are judged by single entities, as names are, and by kinds, as
words are that announce a secret.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.storage import free_prefix, small, stored

#: The text patterns of each kind, in the order of the results.  Repeats never give characters back, and
#: a run of characters is only tried from its start, so long runs take linear time and constant stack.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: What every match of a kind contains; texts without it are not searched.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

#: Runs of 20 or more letters and digits, with both among them: no word and no number, but a key.
SECRET = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{20,}+"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
SPAN = "struct<kind:string,start:int,end:int,value:string>"

#: Letters of a word that can give an entity away, and characters around an entity in which it counts.
TERM = r"\p{L}{3,}"
NEAR = 80


def _is_kind(kind: str) -> Callable[[Column], Column]:
    """Whether a match of the kind's pattern, as a span, is one of the kind."""
    return lambda span: _has_form(kind, span["value"])


def _has_form(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def located(text: Column, pattern: Column, kind: str) -> Column:
    """Every match of the pattern as ``SPAN``: leftmost first, without overlap, in code points."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(so_far: Column, x: Column) -> Column:
        begin = so_far["at"] + F.length(x["gap"])
        end = begin + F.length(x["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda x: x["spans"])).otherwise(start["spans"])


def direct_identifiers(text: Column) -> Column:
    """The spans of all kinds of ``PATTERNS``, by kind and then by place."""
    none = F.array().cast(f"array<{SPAN}>")
    spans = []
    for kind, pattern in PATTERNS.items():
        worth = text.contains(SIGNS[kind]) if SIGNS[kind] else F.lit(True)
        if kind in ("ip", "card"):
            worth &= text.rlike(r"[0-9][\x20.-]?[0-9]")
        found = F.filter(located(text, F.lit(pattern), kind), _is_kind(kind))
        spans.append(F.when(worth, found).otherwise(none))
    return F.concat(*spans)


def protected_entities(text: Column) -> Column:
    """The direct identifiers, then the secrets."""
    none = F.array().cast(f"array<{SPAN}>")
    return F.concat(direct_identifiers(text), F.when(text.rlike(SECRET), located(text, F.lit(SECRET), "secret")).otherwise(none))


def revealing_terms(found: DataFrame, hidden_bits: float, smoothing: float = 1.0) -> DataFrame:
    """``term``: words that leave at most ``hidden_bits`` of some entity's information hidden.

    ``found`` has ``text`` and ``spans``.  The chance of meeting the entity near the word is taken as the
    number of texts that have both together, over all texts with the word plus ``smoothing``, so one
    meeting is no proof.  Equal surroundings and equal texts count once.  A word must also tell at least
    one bit, so none reveals what most texts hold anyway.
    """
    n_docs = found.count()
    words_of = lambda text: F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))).alias("term")
    near = found.filter("size(spans) > 0").select("text", F.xxhash64("text").alias("doc"), F.explode("spans").alias("span"))
    before = F.expr(f"substring(text, greatest(1, span.start + 1 - {NEAR}), least(span.start, {NEAR}))")
    context = F.lower(F.concat_ws(" ", before, F.expr(f"substring(text, span.end + 1, {NEAR})")))
    entities = F.explode(F.array("span.value", "span.kind")).alias("entity")
    contexts = stored(near.select("doc", entities, context.alias("context")), "entity-contexts")
    held = contexts.select("doc", words_of("context")).distinct().groupBy("term").agg(F.count("*").alias("n_near"))
    contexts = contexts.groupBy("entity", "context").agg(F.min("doc").alias("doc"))
    pairs = contexts.select("entity", "doc", words_of("context")).distinct().groupBy("entity", "term").agg(F.count("*").alias("n_both"))
    hidden = lambda n: F.log2((F.col(n) + smoothing) / F.col("n_both"))
    # A word is in at least as many texts as have it near some entity, which rules out most words.
    pairs = pairs.join(held, "term").filter(hidden("n_near") <= hidden_bits)
    sizes = contexts.select("entity", "doc").distinct().groupBy("entity").agg(F.log2(F.lit(float(max(n_docs, 1))) / F.count("*")).alias("information"))
    pairs = stored(pairs.join(sizes, "entity").filter(F.col("information") - hidden("n_near") >= 1), "entity-terms")
    if pairs.isEmpty():
        return pairs.select("term")
    asked = small(stored(pairs.select("term").distinct(), "asked-terms"))
    words = found.select(F.xxhash64("text").alias("doc"), words_of(F.lower("text"))).join(asked, "term").distinct()
    frequency = words.groupBy("term").agg(F.count("*").alias("n_term"))
    reveals = (hidden("n_term") <= hidden_bits) & (F.col("information") - hidden("n_term") >= 1)
    return pairs.join(frequency, "term").filter(reveals).select("term").distinct()


def find_personal_data(docs: DataFrame, hidden_bits: float = 0.75) -> DataFrame:
    """Add ``spans``, an array of ``SPAN``, to every row of ``docs``.

    ``docs`` needs ``text``; a null text has no spans.  Direct identifiers come first, then
    secrets, then the revealing words as kind ``term``.  An input column named ``spans`` is replaced.
    """
    own = free_prefix(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.withColumn("spans", protected_entities(text))
    terms = stored(revealing_terms(found.select(text.alias("text"), "spans"), hidden_bits), "revealing-terms")
    if terms.isEmpty():
        return found
    key = F.xxhash64("text")
    words = docs.select(key.alias(f"{own}key"), F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))).alias("term"))
    of_text = stored(words.join(small(terms), "term").groupBy(f"{own}key").agg(F.array_sort(F.collect_set("term")).alias(f"{own}terms")), "texts-with-terms")
    marked = found.join(small(of_text), key == F.col(f"{own}key"), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(f"{own}terms", "|"), F.lit(r")(?!\p{L})"))
    spans = F.when(F.col(f"{own}terms").isNotNull(), F.concat("spans", located(text, pattern, "term"))).otherwise(F.col("spans"))
    return marked.withColumn("spans", spans).drop(f"{own}key", f"{own}terms")


def masked_text(text: Column, spans: Column) -> Column:
    """The text with every span generalised to its kind, such as ``<email>``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(so_far: Column, span: Column) -> Column:
        kept = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        longer = F.struct(span["end"].alias("at"), F.concat(so_far["out"], kept, F.lit("<"), span["kind"], F.lit(">")).alias("out"))
        inside = F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), so_far["out"].alias("out"))
        return F.when(span["start"] >= so_far["at"], longer).otherwise(inside)

    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(by_place, start, add, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame) -> DataFrame:
    """Replace the personal data in ``text`` by its kind; null stays null and all columns are kept."""
    own = free_prefix(docs)
    found = find_personal_data(docs.withColumn(f"{own}row", F.struct(*docs.columns)).select("text", f"{own}row"))
    cleaned = found.select(f"{own}row", F.when(F.col("text").isNotNull(), masked_text(F.col("text"), F.col("spans"))).alias("text"))
    return cleaned.select(*(F.col("text") if c == "text" else F.col(f"{own}row")[c].alias(c) for c in docs.columns))


def sanitise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every row of ``documents``: counts, all spans, and a digest of the direct ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    direct = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *counts, F.sha2(written(direct), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
