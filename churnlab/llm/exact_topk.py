"""Exact top-k by integer inner product over a bit-sliced index.

Each attribute (vector component) is quantised and stored as bitmaps, one for
each binary digit, with one bit per row.  A query's score is a weighted sum of
those bitmaps, added for all rows of a block at once with carry-save adders.
The sum's own slices, read from the most significant down, give the k-th best
value; rows within the quantisation error of it are resolved by the exact
inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import read_table
from churnlab.llm.vectors import best_rows, matrix, meet_in_blocks, usable_vectors

TOP = 10
QUERY_EVERY = 100
SCALE = 1024
SLICES = 8


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of 0/1 -> bitmaps of 64-bit words along the last axis."""
    spare = -bits.shape[-1] % 64
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, spare)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(np.uint64)


class BitSlicedIndex:
    """Bitmaps of the leading ``slices`` binary digits of every attribute above its minimum."""

    def __init__(self, values: np.ndarray, slices: int = SLICES):
        self.values = values
        self.low = values.min(axis=0)
        above = values - self.low
        self.shift = max(0, int(above.max()).bit_length() - slices)
        digits = np.arange(max(1, int(above.max() >> self.shift).bit_length()))
        quantised = (above >> self.shift).T
        plain = _pack(((quantised[:, None, :] >> digits[:, None]) & 1).astype(np.uint8))
        self.all_rows = _pack(np.ones(len(values), dtype=np.uint8))
        # The second half holds the complements, for attributes with a negative weight.
        self.maps = np.stack([plain, ~plain & self.all_rows])

    def add(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of the sum over attributes of |weight| times
        the quantised value, or times its complement where the weight is negative."""
        size, sign = np.abs(weights), (weights < 0).astype(int)
        digits = self.maps.shape[2]
        columns: dict[int, list[np.ndarray]] = {}
        for power in range(int(size.max()).bit_length()):
            used = np.flatnonzero((size >> power) & 1)
            for digit in range(digits):
                columns.setdefault(power + digit, []).append(self.maps[sign[used], used, digit])
        result, place = [], 0
        while place in columns:
            layer = np.concatenate(columns.pop(place))
            carries = []
            while len(layer) > 1:
                third = max(1, len(layer) // 3)
                a, b = layer[:third], layer[third:2 * third]
                c = layer[2 * third:3 * third] if len(layer) > 2 else np.zeros_like(a)
                odd = a ^ b
                carries.append((a & b) | (odd & c))
                layer = np.concatenate([odd ^ c, layer[3 * third:]])
            if carries:
                columns.setdefault(place + 1, []).extend(carries)
            result.append(layer[0] if len(layer) else np.zeros_like(self.all_rows))
            place += 1
        return result

    def top(self, query: np.ndarray, k: int, excluded: np.ndarray) -> np.ndarray:
        """Row numbers that hold the ``k`` best inner products, boundary rows included."""
        rows = self.all_rows & ~_pack(excluded.astype(np.uint8))
        if not query.any() or int(np.bitwise_count(rows).sum()) <= k:
            return np.flatnonzero(~excluded)
        slices = self.add(query)
        # The k-th largest sum, one binary digit after the other from the top.
        equal, wanted, bound = rows, k, 0
        for place in range(len(slices) - 1, -1, -1):
            ones = equal & slices[place]
            count = int(np.bitwise_count(ones).sum())
            if count >= wanted:
                equal, bound = ones, bound | 1 << place
            else:
                equal, wanted = equal & ~slices[place], wanted - count
        # What the dropped digits can add to one row against another, in units of the sum.
        error = ((1 << self.shift) - 1) * int(np.abs(query).sum())
        bound = max(0, bound - -(-error // (1 << self.shift)))
        above, equal = np.zeros_like(rows), rows
        for place in range(len(slices) - 1, -1, -1):
            if bound >> place & 1:
                equal = equal & slices[place]
            else:
                above, equal = above | (equal & slices[place]), equal & ~slices[place]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))


def search_block(k: int = TOP, scale: int = SCALE, slices: int = SLICES):
    """The search of one block of candidates for one block of queries."""

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            ids = candidates["vec_id"].to_numpy()
            index = BitSlicedIndex(np.floor(scale * matrix(candidates["embedding"])).astype(np.int64), slices)
            wanted = np.floor(scale * matrix(queries["embedding"])).astype(np.int64)
            for query_id, query in zip(queries["vec_id"].to_numpy(), wanted):
                rows = index.top(query, k, ids == query_id)
                scores = index.values[rows] @ query
                best = np.lexsort((ids[rows], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of highest integer inner product.

    Components count as ``floor(scale * x)``.  Both tables hold ``(vec_id,
    embedding)`` as :func:`usable_vectors` returns them; a query never finds its
    own id; ties go to the smaller id; no rows give an empty result."""
    everywhere = F.pmod(F.xxhash64("vec_id"), F.lit(1)).alias("part")  # one part holds all
    found = meet_in_blocks(vectors.select(everywhere, "vec_id", "embedding"), queries.select(everywhere, "vec_id", "embedding"),
                           search_block(k, scale), "query_id long, vec_id long, score long")
    return best_rows(found, k)


def embeddings_exact_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
