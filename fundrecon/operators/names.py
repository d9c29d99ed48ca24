"""Names that differ by a typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrecon.functions.unicode import fund_name_norm

#: Words that tell one fund of a series from another: a class letter, a number, a Roman numeral.
SERIES_WORD = r"^(?:\p{L}|\p{Nd}+|[ivx]+)$"


def name_forms(ledger: DataFrame, holdings: DataFrame) -> DataFrame:
    """``kind``, ``name`` and ``rows``: each normal form of owner and fund names, with its ledger rows.

    Names that only the platform knows have 0 rows.  Each spelling is normalised once, not once per row.
    """
    typed = lambda rows, kind, column, n: rows.select(F.lit(kind).alias("kind"), F.col(column).alias("name"), F.lit(n).cast("long").alias("rows"))
    names = typed(ledger, "owner", "owner_name", 1).unionByName(typed(ledger, "fund", "instrument_match", 1))
    names = names.unionByName(typed(holdings, "fund", "security_name", 0)).filter("name is not null")
    spellings = names.groupBy("kind", "name").agg(F.sum("rows").alias("rows"))
    forms = spellings.select("kind", fund_name_norm(F.col("name")).alias("name"), "rows").filter("name <> ''")
    return forms.groupBy("kind", "name").agg(F.sum("rows").alias("rows"))


def _without(text: str, place: str) -> Column:
    """The text without its character at ``place`` (from 0); unchanged if the place is its end."""
    return F.expr(f"concat(left({text}, {place}), substring({text}, {place} + 2))")


def misspelt_names(forms: DataFrame) -> DataFrame:
    """Pairs of names of one kind that one or two edits turn into each other.

    An edit inserts, deletes or replaces one character.  Two such names have a text in common that is
    left when up to two characters are deleted from each.  Those texts are compared by their hashes, so
    names meet only if they are nearly equal, and the edits of each pair met are then counted.  A fund's
    :data:`SERIES_WORD` words are part of the hash: Fund II is no misspelling of Fund III.
    """
    series = F.when(F.col("kind") == "fund", F.filter(F.split("name", " "), lambda word: word.rlike(SERIES_WORD)))
    # A stated number of partitions keeps Spark from merging the short table of names into one task.
    n_tasks = int(forms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = forms.repartition(n_tasks, "kind", "name").withColumn("_series", F.xxhash64("kind", F.to_json(F.struct(series.alias("words")))))
    once = marked.select("*", F.explode(F.expr("sequence(0, length(name))")).alias("_first"))
    once = once.withColumn("_left", _without("name", "_first"))
    twice = once.select("*", F.explode(F.expr("sequence(_first, greatest(_first, length(_left)))")).alias("_second"))
    key = F.xxhash64("_series", _without("_left", "_second"))
    keyed = twice.select(key.alias("_key"), "kind", "name", "rows").repartition("_key", "kind").distinct()
    # Spark takes this table for a small one, as it does not foresee how many texts a name leaves.
    a, b = keyed.alias("a"), keyed.hint("merge").alias("b")
    met = a.join(b, (F.col("a._key") == F.col("b._key")) & (F.col("a.kind") == F.col("b.kind")) & (F.col("a.name") < F.col("b.name")))
    pairs = met.select("a.kind", F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b"))
    # Each name meets itself by every text it leaves; those meetings are not worth a count.
    edits = F.when(F.col("name_a") < F.col("name_b"), F.levenshtein("name_a", "name_b", 2))
    return pairs.distinct().withColumn("edits", edits).filter("edits > 0").select("kind", "name_a", "name_b", "edits", "rows_a", "rows_b")
