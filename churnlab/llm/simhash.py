"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles, so documents that share most shingles differ in few bits.
Fingerprints at most three bits apart are linked.  Cut into two 32-bit
segments, three differing bits leave one segment with at most one of them;
with that bit deleted the segments are equal.  So each fingerprint is indexed
under every one-bit deletion of each segment, equal entries meet in an
equality join, and the join condition verifies the whole distance.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.components import connected_components
from churnlab.llm.tables import numbered, packed, read_table, taken_rows
from churnlab.workspace import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SEGMENT_BITS = 32
# An index entry with more fingerprints than this is linked through shared
# deletions of the rest of the fingerprint instead of pair by pair.
PAIRWISE_LIMIT = 8192

# For each byte value its 8 bits as 8 counters of one byte each.
_BYTE_COUNTS = np.array([sum(((b >> i) & 1) << (8 * i) for i in range(8)) for b in range(256)], dtype=np.uint64)


def fingerprint_of(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text as an unsigned 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased; repeated
    shingles count each time.  A text with fewer words than a shingle is one
    shingle; a text without words (also null) has fingerprint 0."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    total = len(words) - shingle_words + 1
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, total, 1 << 20):  # bounds memory for very long texts
        part = words[start:start + (1 << 20) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64)
        lanes = _BYTE_COUNTS[hashes.view(np.uint8).reshape(-1, 8)]
        # A one-byte counter holds 255 rows.
        sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
        set_bits += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a (signed) long column, never null."""

    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return column(text.cast("binary"))


def _deletions(fp: Column) -> Column:
    """Index entries of a fingerprint: (segment, deleted bit) and the segment without that bit."""
    entries = []
    for segment in range(2):
        value = F.shiftrightunsigned(fp, SEGMENT_BITS * segment).bitwiseAND((1 << SEGMENT_BITS) - 1)
        for bit in range(SEGMENT_BITS):
            slot = segment * SEGMENT_BITS + bit
            kept = value.bitwiseAND(~(1 << bit))
            entries.append(kept.bitwiseOR(F.lit(slot << SEGMENT_BITS)))
    return F.array(*entries)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS,
                      pairwise_limit: int = PAIRWISE_LIMIT) -> DataFrame:
    """``(a, b)`` links that connect all distinct ``fp`` at most ``max_bits`` (up to 3) apart.

    Every pair within the distance is linked directly, except inside index
    entries with more than ``pairwise_limit`` fingerprints: there, all that
    agree outside three deleted bits link to the smallest of them.  Those are
    mutually within the distance, so components stay exact and the rows stay
    in proportion to the fingerprints."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with one deleted bit each find at most 3 differing bits")
    entries = fingerprints.select("fp", F.explode(_deletions(F.col("fp"))).alias("entry"))
    sized = entries.withColumn("n", F.count("*").over(Window.partitionBy("entry"))).where("n > 1")
    sized = materialize(sized, "fingerprint_index")
    small = sized.where(F.col("n") <= pairwise_limit)
    left, right = small.select("entry", F.col("fp").alias("a")), small.select("entry", F.col("fp").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = left.join(right, (left.entry == right.entry) & (F.col("a") < F.col("b")) & near).select("a", "b")
    large = sized.where(F.col("n") > pairwise_limit).select("fp", "entry")
    if large.isEmpty():
        return pairs.distinct()
    return pairs.unionByName(_star_links(large, max_bits)).distinct()


def _star_links(entries: DataFrame, max_bits: int) -> DataFrame:
    """Links inside crowded index entries, in rows proportional to the fingerprints.

    An entry's members agree in one segment but for one bit.  Deleting up to
    ``max_bits`` bits in all gives groups whose members are all within the
    distance; each group is linked to its smallest member."""
    slot = F.shiftright("entry", SEGMENT_BITS)
    other = F.when(slot < SEGMENT_BITS, SEGMENT_BITS).otherwise(0)
    own_bit = F.expr("shiftleft(1L, cast(shiftright(entry, 32) as int))")
    # Members that differ in the entry's own bit delete it first.  Equal segments
    # may lose one bit more of the other one; they share all entries of the
    # segment, so its first entry alone covers them.
    used_own = entries.select("fp", other.alias("other"), own_bit.alias("mask"), F.lit(1).alias("used"))
    equal = entries.where(slot % SEGMENT_BITS == 0).select(
        "fp", other.alias("other"), F.lit(0).cast("long").alias("mask"), F.lit(0).alias("used"))
    state = used_own.unionByName(equal).where(F.col("used") <= max_bits).withColumn("last", F.lit(-1))
    for _ in range(max_bits):
        more = state.where((F.col("used") < max_bits) & (F.col("last") < SEGMENT_BITS - 1)).withColumn(
            "last", F.explode(F.sequence(F.col("last") + 1, F.lit(SEGMENT_BITS - 1))))
        more = more.withColumn("mask", F.expr("mask | shiftleft(1L, other + last)")).withColumn(
            "used", F.col("used") + 1)
        state = state.where(F.col("used") == max_bits).unionByName(more)
    members = state.select("fp", "mask", F.col("fp").bitwiseAND(F.bitwise_not("mask")).alias("rest")).distinct()
    centres = members.groupBy("mask", "rest").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
    return members.join(centres, ["mask", "rest"]).where("fp <> a").select("a", F.col("fp").alias("b"))


def fingerprint_classes(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp`` (repeats allowed) -> ``(fp, class)`` for fingerprints with a near neighbour.

    ``class`` is the smallest fingerprint reachable; fingerprints without a
    neighbour are left out and form their own class."""
    links = fingerprint_links(fingerprints.select("fp").distinct(), max_bits)
    return connected_components(links).select(F.col("node").alias("fp"), F.col("component").alias("class"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included.  Null and empty texts share fingerprint 0 and link like any
    other; repeated rows come back as often as they came in; rows with a null
    ``doc_id`` take part but never name a component unless all are null.
    Other columns are ignored."""
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    return _with_components(prints, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def _with_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add ``class`` and ``component_id`` to rows with ``doc_id`` and ``fp``."""
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    classes = fingerprint_classes(distinct, max_bits)
    labelled = distinct.join(classes, "fp", "left").withColumn("class", F.coalesce("class", "fp"))
    named = labelled.groupBy("class").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.select("fp", "class").join(named, "class"), "fp")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, columns unchanged.

    The row with the smallest ``doc_id`` stays (nulls last; among repeats, one of them)."""
    rows = numbered(packed(docs).withColumn("fp", fingerprint(F.col("doc.text"), shingle_words)), "fingerprinted")
    prints = rows.select("doc.doc_id", "fp", "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = _with_components(prints, max_bits).groupBy("class").agg(first.alias("first")).select("first._row", F.lit(1).alias("repeats"))
    return taken_rows(rows, kept).select("doc.*")


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
