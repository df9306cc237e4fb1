"""I-Match fingerprints: documents known by their telling words.

Words that most documents hold say nothing, and words that hardly any other
holds are often slips.  The lexicon keeps the words whose inverse document
frequency lies in a band between the two.  It is dealt at random into subsets, and a
document gets one hash for each: of its distinct words in that subset,
sorted.  An edit changes the hashes of the subsets whose words it touches and
leaves the others, so the share of equal hashes tells how alike two texts are.

A long text has many words in each subset, so that any edit would touch them all.  Each
subset is therefore halved again and again at random, and a text is hashed by the
smallest part that still holds a word of its own.

Everything is expressed in Spark's built-in functions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Subsets of the lexicon, and hashes in a fingerprint.
SUBSETS = 32
#: The lexicon is a table of this many bits, whatever the size of the corpus.
LEXICON_BITS = 1 << 20
NOT_A_WORD = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class Lexicon:
    """One bit for each hashed word, 64 to a number.

    A few words outside the band share a bit with one inside and pass too.  They do so in every text, so
    equal texts still get equal fingerprints.
    """

    bits: list[int]

    def holds(self, word: Column) -> Column:
        # As a JSON text the table becomes one constant of the plan.
        table = F.from_json(F.lit(json.dumps(self.bits)), "array<bigint>")
        place = F.shiftright(word, 6).bitwiseAND(len(self.bits) - 1).cast("int")
        return F.getbit(F.get(table, place), word.bitwiseAND(63).cast("int")) == 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out only once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def words(text: Column) -> Column:
    """Hashes of the distinct words of a text, from 0 up, in ascending order."""
    hashed = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_A_WORD), lambda w: F.when(w != "", F.shiftrightunsigned(F.xxhash64(w), 1)))
    return F.array_sort(F.array_distinct(F.array_compact(hashed)))


def build_lexicon(documents: DataFrame, idf_band: tuple[float, float] = (3.0, 8.5)) -> Lexicon:
    """The words of all documents whose ``ln(documents / holders)`` lies in the band.

    The default leaves out words that more than a twentieth of the documents hold, or fewer than one in about 5,000.
    """
    holders = documents.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    n_documents = documents.count()
    within = holders.filter(F.col("n").between(n_documents * math.exp(-idf_band[1]), n_documents * math.exp(-idf_band[0])))
    place = F.shiftright("word", 6).bitwiseAND(LEXICON_BITS // 64 - 1)
    found = within.groupBy(place.alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, cast(word & 63 AS INT))")).alias("set")).collect()
    bits = [0] * (LEXICON_BITS // 64)
    for row in found:
        bits[row["place"]] = row["set"]
    return Lexicon(bits)


def fingerprint(text: Column, lexicon: Lexicon) -> Column:
    """The text's hashes as four hexadecimal digits each, joined by dots; a subset without a word leaves its place empty.

    A text without words of the lexicon goes by all its words, and a text without words by its characters.
    """

    def subset_hash(own: Column) -> Column:
        # Numbers whose highest bit is that of the least one differ from it by less than itself.
        least = F.get(own, 0)
        deepest = F.filter(own, lambda word: word.bitwiseXOR(least) <= least)
        return F.when(F.size(own) > 0, F.right(F.hex(F.xxhash64(deepest)), F.lit(4))).otherwise("")

    def hashes(known: Column) -> Column:
        subsets = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: F.filter(known, lambda word: F.shiftright(word, 20).bitwiseAND(SUBSETS - 1) == k))
        return F.array_join(F.transform(subsets, subset_hash), ".")

    def telling(all_words: Column) -> Column:
        return _once(F.filter(all_words, lexicon.holds), lambda kept: F.when(F.size(kept) > 0, kept).when(F.size(all_words) > 0, all_words).otherwise(F.array(F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 1))))

    return _once(_once(words(text), telling), hashes)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among those that either fingerprint has, from 0 to 1."""
    pairs = F.filter(F.arrays_zip(F.split(one, r"\.").alias("a"), F.split(other, r"\.").alias("b")), lambda p: (p["a"] != "") | (p["b"] != ""))
    return _once(pairs, lambda all_: F.size(F.filter(all_, lambda p: p["a"] == p["b"])) / F.size(all_))


def with_fingerprints(documents: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """The documents, all columns, with a further one named ``fingerprint``, which replaces any column of that name.

    Without a lexicon it is built from the documents.  Null texts count as
    empty; all texts without characters share a fingerprint, and so do equal texts.
    """
    return documents.withColumn("fingerprint", fingerprint(F.col("text"), lexicon or build_lexicon(documents)))
