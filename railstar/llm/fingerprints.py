"""Document fingerprints that add up: a homomorphic hash of a text's passages.

Each passage (a sentence of a paragraph, or a part of one) hashes to a wide vector of single bits, and a
document's fingerprint is the sum of its passages' vectors, each entry modulo a power of
two.  The order of passages does not matter, and a passage is added to or taken out of a
fingerprint by adding or subtracting its vector.  An entry is expected to be half the
number of passages; two fingerprints that stray from that in the same entries share passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.corpus import documents, staged, stored_row
from railstar.operators.keys import assign_surrogate_keys

# Two entries are summed in each 64-bit number, 32 bits apart, so that sums cannot meet.
_ENTRY_BITS = 32
_BOTH_LOW_BITS = (1 << _ENTRY_BITS) + 1
# Entries of a fingerprint; each is stored modulo 2 ** 16.
ENTRIES = 128
_MODULUS_BITS = 16
# A passage ends behind a line break, or behind the white space after . ! or ?
_BREAKS = r"\n+|(?<=[.!?])\s+"
# It also ends before every word whose hash is a multiple of this, wherever the word stands.
_WORDS_APART = 8


def passages(text: Column) -> Column:
    """The text's passages with their order forgotten; an empty text is one empty passage.

    Where a passage ends depends on the words beside that place alone, so an edit changes few
    passages, also in a text without punctuation.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.transform(F.split(text, " "), lambda word: F.concat(
        F.when(F.xxhash64(word) % _WORDS_APART == 0, "\n").otherwise(" "), word))
    return F.split(F.array_join(words, "").substr(F.lit(2), F.length(text)), _BREAKS)


def _pair_bits(passage: Column) -> list[Column]:
    """The passage's vector of bits, two entries to a number."""
    hashes = [F.xxhash64(F.lit(i), passage) for i in range(ENTRIES // 2 // _ENTRY_BITS)]
    return [F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(_BOTH_LOW_BITS))
            for h in hashes for bit in range(_ENTRY_BITS)]


def fingerprint_sums(passage: Column) -> Column:
    """Aggregate the entries of all passages in a group, with their number in front."""
    return F.array(F.count(F.lit(1)), *[F.sum(pair) for pair in _pair_bits(passage)])


def as_text(sums: Column) -> Column:
    """A fingerprint as hexadecimal digits: 16 for the number of passages, four for each entry."""
    low = (1 << _MODULUS_BITS) - 1
    entries = F.transform(F.slice(sums, 2, ENTRIES // 2), lambda x: F.lpad(F.hex(
        F.shiftleft(F.shiftright(x, _ENTRY_BITS).bitwiseAND(F.lit(low)), _MODULUS_BITS)
        .bitwiseOR(x.bitwiseAND(F.lit(low)))), 8, "0"))
    passage_count = F.lpad(F.hex(F.element_at(sums, 1)), 16, "0")
    return F.lower(F.concat(passage_count, F.array_join(entries, "")))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two fingerprints' strays, from 0 (nothing in common) to 1 (equal)."""
    low = (1 << _ENTRY_BITS) - 1

    def strays(sums: Column) -> Column:
        pairs = F.slice(sums, 2, ENTRIES // 2)
        n = F.element_at(sums, 1)
        return F.concat(
            F.transform(pairs, lambda x: (F.shiftright(x, _ENTRY_BITS) * 2 - n).cast("double")),
            F.transform(pairs, lambda x: (x.bitwiseAND(F.lit(low)) * 2 - n).cast("double")))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    x, y = strays(a), strays(b)
    size = F.sqrt(dot(x, x) * dot(y, y))
    cosine = F.when(size > 0, dot(x, y) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def text_fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(keys, sums): the fingerprint of each text, as ``fingerprint_sums`` has it.

    ``keys`` tell texts apart; rows with equal keys are taken as parts of one text.
    """
    return (texts.select(*keys, F.explode(passages(F.col(text))).alias("passage"))
            .groupBy(*keys).agg(fingerprint_sums(F.col("passage")).alias("sums")))


def with_next_start(docs: DataFrame, key: str) -> DataFrame:
    """Replace the last quarter of each text by the start of the next document's text.

    Returns ``key``, ``doc_id``, ``n_chars``, ``next_key``, ``text`` and ``edited``.  ``key``
    is unique.  Documents follow each other by ``doc_id``, null first and ties by ``key``;
    the first follows the last.
    """
    sizes = staged(docs.select(key, "doc_id", F.length("text").cast("long").alias("n_chars")),
                   "sizes")
    order = [F.col("doc_id").asc_nulls_first(), F.col(key)]
    ranked = staged(assign_surrogate_keys(sizes, order, "place", id_type="long"), "places")
    total = ranked.count()
    follower = ranked.select(F.col(key).alias("next_key"),
                             F.when(F.col("place") == 1, total).otherwise(F.col("place") - 1)
                             .alias("place"))
    pairs = staged(ranked.join(follower, "place"), "pairs")
    wanted = pairs.select(F.col("next_key").alias(key), F.col(key).alias("before_key"),
                          F.floor(F.col("n_chars") / 4).cast("int").alias("wanted"))
    # Both uses of the texts read one shuffle by key.
    texts = docs.select(key, "text").repartition(key)
    starts = texts.join(wanted, key).select(
        F.col("before_key").alias(key), "wanted",
        F.expr("substring(text, 1, wanted)").alias("start"))
    return texts.join(pairs.drop("place"), key).join(starts, key).withColumn(
        "edited", F.concat(F.expr("substring(text, 1, int(n_chars) - wanted)"), "start")).drop(
            "start", "wanted")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited texts, and how alike they are.

    ``docs`` needs ``doc_id`` and ``text``, and must come from stored files, as rows are told
    apart by their place there; further columns are ignored.  ``edited`` texts are those of
    ``with_next_start``.  A null text counts as empty; repeated rows and null ids each give a
    row of their own, and an only document is followed by itself.  Texts shorter than four
    characters stay as they are.  An empty table gives no rows.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    rows = docs.select(stored_row().alias("row"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    edits = with_next_start(rows, "row")
    both = edits.select("row", "doc_id", "n_chars", "next_key", F.posexplode(
        F.array("text", "edited")).alias("is_edit", "text")).withColumn(
            "sha256", F.when(F.col("is_edit") == 1, F.sha2(F.col("text").cast("binary"), 256)))
    keys = ["row", "doc_id", "n_chars", "next_key", "is_edit", "sha256"]
    found = staged(text_fingerprints(both, keys, "text"), "fingerprints")
    own = found.where("is_edit = 0").drop("is_edit", "sha256")
    edited = found.where("is_edit = 1").select("row", F.col("sums").alias("edited"),
                                               F.col("sha256").alias("edited_sha256"))
    following = own.select(F.col("row").alias("next_key"), F.col("sums").alias("next"))
    return own.join(edited, "row").join(following, "next_key").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("sums")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("sums"), F.col("edited")).alias("near_edited"),
        likeness(F.col("sums"), F.col("next")).alias("near_next"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, its edited text and the document after it."""
    return compare_with_edits(documents(spark, folder))
