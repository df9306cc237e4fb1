"""Find personal data in texts: fixed patterns, and identifiers that their context gives away.

E-mail addresses, IP addresses, payment cards and phone numbers have forms of
their own.  What surrounds them is used to find others.  A label such as ``id:``
or ``contact =`` in front of known entities becomes a pattern, and so do the two
or three words before or after them, as in ``member number ...``.  What else stands in that
place may be an identifier too.  Patterns and the values in them form a graph.
A pattern's confidence is the share of personal data among its values, a
value's is the chance that one of its patterns is right, and both are worked
out in turn, starting from the known entities.  Values above the threshold are
reported with kind ``identifier``; they have six digits or more, as shorter
numbers are mostly years, prices and counts.

Everything is a DataFrame expression or a join; texts stay where they are and
only the matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import keyed, original_id, read_corpus, written

#: Kinds in the order of the results.  Possessive quantifiers and the look-behinds keep the work linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "identifier": r"(?<![^\s:#=])[^\s:#=0-9]*+[0-9][^\s:#=]*+",
}
KINDS = [kind for kind in PATTERNS if kind != "identifier"]
#: The last word in front of a value if it ends as a label does.
LABEL = r"([^\s:#=]+\s?[:#=])\s*$"
KEY = ["id", "text_key"]


def matches(documents: DataFrame) -> DataFrame:
    """Every match of every pattern: ``kind, begin, end, value`` and the ``contexts`` it stands in."""
    found = [
        F.struct(F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("values"))
        for kind, pattern in PATTERNS.items()
    ]
    hit = documents.select(*KEY, "text", F.explode(F.filter(F.array(*found), lambda x: F.size(x["values"]) > 0)).alias("hit"))
    # A match begins where the texts between the matches and the earlier matches end.
    between = F.transform(F.split("text", F.col("hit.pattern"), -1), lambda x: F.struct(F.length(x).alias("length"), F.right(x, F.lit(80)).alias("tail"), F.left(x, F.lit(80)).alias("start")))
    each = hit.select(*KEY, F.col("hit.kind").alias("kind"), F.posexplode(F.arrays_zip(F.col("hit.values").alias("value"), between.alias("gap"), F.slice(between, 2, F.size("hit.values")).alias("next"))).alias("n", "match"))
    each = each.filter(F.col("match.value").isNotNull()).select(
        *KEY, "kind", "n", F.col("match.value").alias("value"), F.col("match.gap.length").alias("gap"),
        _contexts(F.lower("match.gap.tail"), F.lower("match.next.start")).alias("contexts"),
    )
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy(*KEY, "kind").orderBy("n"))
    return each.dropDuplicates([*KEY, "kind", "n"]).withColumn("end", end).withColumn("begin", F.col("end") - F.length("value")).filter(_valid())


def _contexts(before: Column, after: Column) -> Column:
    """The label in front of a value, and the two and three words on either side of it, as patterns."""
    label = F.nullif(F.regexp_extract(before, LABEL, 1), F.lit(""))
    words = [F.regexp_extract(before, rf"(?:^|\s)((?:\S+\s+){{{n - 1}}}\S+)\s+$", 1) for n in (2, 3)] + [F.regexp_extract(after, rf"^\s+(\S+(?:\s+\S+){{{n - 1}}})(?:\s|$)", 1) for n in (2, 3)]
    placed = [F.when(text != "", F.concat(text, F.lit(" ...")) if i < 2 else F.concat(F.lit("... "), text)) for i, text in enumerate(words)]
    return F.array_compact(F.array(label, *placed))


def _valid() -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    # From the right, every second digit counts double; positions beyond the digits count nothing.
    luhn = F.expr(
        "aggregate(transform(sequence(1, length(value)), i -> try_cast(substring(reverse(regexp_replace(value, '[^0-9]', '')), i, 1) AS INT) * if(i % 2 = 0, 2, 1)), "
        "0, (total, x) -> total + coalesce(if(x > 9, x - 9, x), 0)) % 10 = 0"
    )
    parts = F.forall(F.split("value", r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3) & (F.substring(F.concat(F.lit("000"), part), -3, 3) <= "255"))
    return (
        F.when(F.col("kind") == "ip", parts)
        .when(F.col("kind") == "card", F.when(F.length(digits).between(16, 19), luhn).otherwise(False))
        .when(F.col("kind") == "phone", F.length(digits).between(8, 15))
        .when(F.col("kind") == "identifier", (F.length(digits) >= 6))
        .otherwise(True)
    )


def beside_known(found: DataFrame) -> DataFrame:
    """The matches without identifiers that overlap a known entity."""
    known = F.col("kind") != "identifier"
    order = Window.partitionBy(*KEY).orderBy("begin", "end")
    before = F.max(F.when(known, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(known, F.col("begin"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    clear = (F.coalesce(before, F.lit(0)) <= F.col("begin")) & F.coalesce(after >= F.col("end"), F.lit(True))
    return found.withColumn("clear", known | clear).filter("clear").drop("clear")


def trusted_values(found: DataFrame, rounds: int = 3, least_known: int = 5, confidence: float = 0.8) -> DataFrame:
    """Values of unknown kind that their contexts mark as personal data.

    A context counts only with ``least_known`` different known entities in it.
    """
    graph = written(
        found.select("kind", "value", F.explode("contexts").alias("context")).groupBy("context", "value").agg(F.max((F.col("kind") != "identifier").cast("double")).alias("known")), "context-graph"
    )
    # One more than there are, so that a context with few values is never certain.
    believed = graph.withColumn("belief", F.col("known"))
    for _ in range(rounds):
        contexts = believed.groupBy("context").agg((F.sum("belief") / (F.count("*") + 1)).alias("share"), F.sum("known").alias("n_known")).filter(F.col("n_known") >= least_known)
        values = graph.join(contexts, "context").groupBy("value").agg((1 - F.exp(F.sum(F.log(1 - F.col("share"))))).alias("belief"))
        believed = graph.join(values, "value", "left").withColumn("belief", F.greatest("known", F.coalesce("belief", F.lit(0.0))))
    return believed.filter((F.col("known") == 0) & (F.col("belief") >= confidence)).select("value").distinct()


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for each row: ``kind, begin, end`` in characters, end exclusive.

    Spans are sorted by kind, in the order of ``PATTERNS``, then by place; spans
    of different kinds may overlap.  Null and empty texts have none.  Repeated
    rows each get the same spans.
    """
    rows = keyed(documents)
    found = written(beside_known(matches(rows)), "personal-data")
    known = found.filter("kind != 'identifier'")
    others = found.filter("kind = 'identifier'").join(trusted_values(found), "value", "left_semi")
    columns = [*KEY, F.struct(F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).alias("order"), "begin", "end", "kind").alias("span")]
    spans = known.select(*columns).unionByName(others.select(*columns)).groupBy(*KEY).agg(F.sort_array(F.collect_list("span")).alias("spans"))
    return rows.select(*KEY).join(spans, KEY, "left").select(
        original_id().alias("doc_id"),
        F.coalesce(F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["begin"].alias("begin"), s["end"].alias("end"))), F.array()).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    return personal_data(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(named(F.filter("spans", lambda s: s["kind"] != "identifier")), 256).alias("base_sha256"),
        named(F.col("spans")).alias("spans"),
    )
