"""Tell natural text from junk by how far its letters and words stray from its language.

Each document gets two histograms: characters by class, and the commonest words
of its language.  The sum over all sound documents of a language is its
reference.  The Jensen-Shannon distance between the two says how unusual a
document is.  Short texts stray further by chance, so their limit is wider.
Simple rules come first: too few words, or too many of them in repeated
three-word sequences.

All of it is DataFrame expressions: a document is measured in place, and only
the histograms are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import packed, read_corpus, written

#: The commonest words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for was on with as it by",
    "de": "der die und in den von zu das mit sich des auf ist im dem",
    "fr": "de la le et les des en un du une que est pour qui dans",
    "es": "de la que el en y a los del se las por un para con",
}
#: Characters counted together; all others are the last class.
CHARACTER_CLASSES = ["[a-z]+", "[A-Z]+", "[0-9]+", "[\\x20\\x09-\\x0D]+", "[^\\x00-\\x7F]+"]


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_in_repeats(words: Column, size: int = 3) -> Column:
    """How many words lie in sequences of ``size`` words that occur twice or more."""
    sequences = F.transform(
        F.sequence(F.lit(0), F.size(words) - size), lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(size)]).alias("hash"), i.alias("at"))
    )

    def covered(ordered: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(ordered, j)["hash"] == x["hash"], F.lit(False))
        places = F.sort_array(F.transform(F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["at"]))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
            lambda done, at: F.struct((done["n"] + at + size - F.greatest(at, done["reach"])).alias("n"), (at + size).alias("reach")),
            lambda done: done["n"],
        )

    return F.when(F.size(words) < size, 0).otherwise(let(F.sort_array(sequences), covered)).cast("long")


def measured(documents: DataFrame) -> DataFrame:
    """Each document's counts and histograms, beside ``document`` (the input columns but the text)."""
    text = F.col("text")
    has_word = lambda line: line.rlike("[^\\x20\\x09-\\x0D]")
    lines = F.filter(F.split(text, "\n"), has_word)
    language = F.coalesce(F.col("document.lang"), F.lit(""))
    vocabulary = F.coalesce(*[F.when(language == lang, F.split(F.lit(words), " ")) for lang, words in COMMON_WORDS.items()], F.split(F.lit(COMMON_WORDS["en"]), " "))
    every = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
    rows = packed(documents).select("document", "text", F.regexp_extract_all("text", F.lit("([^\\x20\\x09-\\x0D]+)"), F.lit(1)).alias("words"))
    common = F.filter("words", lambda w: w.isin(every))
    left = [F.length(F.regexp_replace(text, kind, "")) for kind in CHARACTER_CLASSES]
    rows = rows.select(
        "document",
        language.alias("language"),
        F.length(text).alias("n_characters"),
        F.size("words").cast("long").alias("n_words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        words_in_repeats(F.col("words")).alias("n_repeat_words"),
        F.array(*left).alias("left"),
        let(common, lambda x: F.transform(vocabulary, lambda v: F.size(F.filter(x, lambda w: w == v)))).alias("common"),
    )
    classes = F.transform("left", lambda n: (F.col("n_characters") - n).cast("double"))
    others = lambda total, counts: F.array(total.cast("double") - F.aggregate(counts, F.lit(0.0), lambda a, x: a + x))
    common = F.transform("common", lambda n: n.cast("double"))
    return rows.select(
        "document", "language", "n_words",
        F.get("left", F.lit(3)).cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines", "n_repeat_words",
        F.concat(classes, others(F.col("n_characters"), classes)).alias("characters"),
        F.concat(common, others(F.col("n_words"), common)).alias("common_words"),
    )


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms, between 0 and 1."""

    def shares(x: Column) -> Column:
        return let(F.aggregate(x, F.lit(0.0), lambda a, n: a + n), lambda total: F.transform(x, lambda n: F.when(total > 0, n / total).otherwise(0.0)))

    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    each = F.zip_with(shares(counts), shares(reference), lambda p, q: (term(p, q) + term(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(each, F.lit(0.0), lambda a, x: a + x)))


def judge_language(documents: DataFrame, least_words: int = 50, steady_words: int = 150, most_characters: float = 0.25, most_words: float = 0.25) -> DataFrame:
    """Counts, distances to the language's reference and the verdict ``kept`` for each document.

    ``base_failed`` marks texts with fewer than ``least_words`` words or over half
    of them in repeated sequences.  Any other text is refused if a distance
    exceeds its limit.  The limits hold as given from ``steady_words`` words on
    and widen below, as the square of a sound text's distance grows with one
    over its length.  A missing language is a language of its own; null texts
    have no words.
    """
    rows = written(measured(documents), "text-measures").withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    sums = lambda name, n: F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(n)]).alias(f"{name}_reference")
    references = rows.filter("NOT base_failed").groupBy("language").agg(sums("characters", len(CHARACTER_CLASSES) + 1), sums("common_words", 16))
    judged = rows.join(references, "language", "left").withColumns(
        {name: F.coalesce(divergence(F.col(column), F.col(f"{column}_reference")), F.lit(0.0)) for name, column in (("character_distance", "characters"), ("word_distance", "common_words"))}
    )
    by_chance = F.greatest(F.lit(0.0), 2 / F.greatest("n_words", F.lit(1)) - 2 / steady_words)
    beyond = lambda name, most: F.col(name) > F.sqrt(most**2 + by_chance)
    unusual = beyond("character_distance", most_characters) | beyond("word_distance", most_words)
    return judged.withColumn("kept", ~F.col("base_failed") & ~unusual).drop("characters", "common_words", "characters_reference", "common_words_reference", "language")


def language_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether its letters and words are those of its language."""
    return judge_language(read_corpus(spark, data_dir, "documents")).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"
    )
