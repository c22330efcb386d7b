"""Short codes for vectors: each part of a vector is replaced by its nearest entry
of a small codebook.

Components are scaled to whole numbers, so sums and distances are exact and don't
depend on the order of the rows.  Vectors are mostly made of parts that begin
alike, and equal parts are stored once with their number.  Sorted, they form a
trie over their components: walking it depth-first, the distances from a prefix to
all entries are summed once and passed down to every part that begins with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import numbered, read_table
from churnlab.workspace import materialize

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def walk_parts(points: np.ndarray, entries: np.ndarray, weights: np.ndarray | None = None,
               totals: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (ties: the first) and squared distance of each of ``points``.

    ``points`` are distinct and in lexicographic order.  With ``weights``, every
    leaf also adds its weighted components and its weight to its entry's row of
    ``totals``."""
    number, width = points.shape
    nearest, least = np.zeros(number, dtype=np.int64), np.zeros(number, dtype=np.int64)
    # Rows that share their first components, how many those are, and their distances so far.
    branches = [(0, number, 0, np.zeros(len(entries), dtype=np.int64))] if number else []
    while branches:
        start, end, depth, shared = branches.pop()
        column = points[start:end, depth]
        heads = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
        sizes = np.diff(np.append(heads, end - start))
        distances = shared + (column[heads, None] - entries[:, depth]) ** 2
        single = sizes == 1
        if single.any():
            leaves = start + heads[single]
            rest = points[leaves, None, depth + 1:] - entries[:, depth + 1:]
            whole = distances[single] + (rest * rest).sum(axis=2)
            nearest[leaves], least[leaves] = whole.argmin(axis=1), whole.min(axis=1)
            if totals is not None:
                own = weights[leaves, None]
                np.add.at(totals, nearest[leaves], np.hstack([points[leaves] * own, own]))
        for i in np.flatnonzero(~single):
            branches.append((start + heads[i], start + heads[i] + sizes[i], depth + 1, distances[i]))
    return nearest, least


def whole_number_vectors(vectors: DataFrame, scale: int = SCALE, parts: int = PARTS) -> DataFrame:
    """The rows that can be coded, with ``_values``: floor(scale * component), filled
    with zeros to a multiple of ``parts``.

    Left out are null and empty vectors, those with a null or non-finite component,
    and those of another length than the most common one.  Components up to 32,768
    keep all distances within 64 bits."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = numbered(vectors.where((F.size("embedding") > 0) & ~bad).withColumn("_values", values).drop("embedding"), "whole_vectors")
    length = rows.groupBy(F.size("_values").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not length:
        return rows
    filling = F.array_repeat(F.lit(0).cast("long"), -length.n % parts)
    return rows.where(F.size("_values") == length.n).withColumn("_values", F.concat("_values", filling))


@dataclass
class Codebooks:
    """``entries[part, entry, position]``."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all components in order, as decimal text joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def improve(self, parts: DataFrame) -> Codebooks:
        """Every entry becomes the rounded-down mean of the parts nearest to it; unused entries stay."""
        books = self.entries
        width = books.shape[2]

        def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = np.zeros((*books.shape[:2], width + 1), dtype=np.int64)
            for frame in frames:
                for part, rows in frame.groupby("part"):
                    points, weights = np.stack(rows["point"].to_numpy()), rows["n"].to_numpy()
                    order = np.lexsort(points.T[::-1])
                    walk_parts(points[order], books[part], weights[order], totals[part])
            part, entry, place = np.indices(totals.shape).reshape(3, -1)
            yield pd.DataFrame({"part": part, "entry": entry, "place": place, "total": totals.ravel()})

        sums = parts.mapInPandas(add_up, "part int, entry int, place int, total long")
        totals = np.zeros((*books.shape[:2], width + 1), dtype=np.int64)
        for row in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
            totals[row.part, row.entry, row.place] = row.total
        counts = totals[:, :, width:]
        return Codebooks(np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books))


def distinct_parts(rows: DataFrame, parts: int) -> DataFrame:
    """``(part, point, n)``: every distinct part of ``_values`` and how often it occurs, in lexicographic order."""
    width = F.size("_values") / parts
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice("_values", (i * width + 1).cast("int"), width.cast("int")))
    found = rows.select(F.posexplode(cut).alias("part", "point")).groupBy("part", "point").agg(F.count("*").alias("n"))
    # Neighbours share long prefixes, whichever task reads them.
    return materialize(found.repartitionByRange("part", "point").sortWithinPartitions("part", "point"), "vector_parts")


def learn_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for ``rows(vec_id, _values)``, begun with the parts of the smallest ``vec_id``."""
    first = rows.select("vec_id", "_values").orderBy(F.col("vec_id").asc_nulls_last(), "_values").limit(entries).collect()
    start = np.array([r["_values"] for r in first], dtype=np.int64)
    books = Codebooks(start.reshape(len(first), parts, -1).transpose(1, 0, 2) if first else np.zeros((parts, 0, 0), dtype=np.int64))
    if first:
        found = distinct_parts(rows, parts)
        for _ in range(rounds):
            books = books.improve(found)
    return books


def encode_vectors(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` with ``code`` (two hex digits a part) and ``error``, the squared distance to what the code stands for."""
    entries = books.entries

    @F.pandas_udf("code string, error long")
    def encode(values: pd.Series) -> pd.DataFrame:
        points = np.stack(values.to_numpy()).reshape(len(values), len(entries), -1)
        codes, errors = np.zeros((len(values), len(entries)), dtype=np.uint8), np.zeros(len(values), dtype=np.int64)
        for part, book in enumerate(entries):
            distinct, place = np.unique(points[:, part], axis=0, return_inverse=True)
            nearest, least = walk_parts(distinct, book)
            codes[:, part] = nearest[place.ravel()]
            errors += least[place.ravel()]
        return pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": errors})

    return rows.withColumn("_coded", encode("_values")).select(*rows.columns, "_coded.*").drop("_values")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, and the error of all that share its label."""
    rows = whole_number_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    books = learn_codebooks(rows)
    coded = materialize(encode_vectors(rows, books), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
