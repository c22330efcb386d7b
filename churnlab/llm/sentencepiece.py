"""SentencePiece BPE encoding and decoding of whole tables.

Each batch of texts is cut where no piece can reach across (before a space
mark), and the stretches not seen before are joined into one text.  A sorted
suffix index of that text is searched for every piece of the vocabulary, which
gives all places where each piece occurs.  Those occurrences are edges from
one character position to a later one; relaxed in order of position they give
the encoding of every prefix: an edge extends a prefix exactly if merging
would keep its piece apart from the prefix's last one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType
from sentencepiece import SentencePieceProcessor

from churnlab.llm.tables import read_table

SPACE = "▁"
_STRETCH = re.compile(f"{SPACE}+[^{SPACE}]*")
# Stretches remembered between batches, so that each is indexed once.
MOST_REMEMBERED = 1 << 17
# Characters indexed at a time.
INDEXED_CHARS = 1 << 16
BATCH_ROWS = 100


class _Stretches(dict):
    """Stretch of text -> its number; new ones are numbered and noted in ``fresh``."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, stretch: str) -> int:
        self.fresh.append(stretch)
        number = self[stretch] = len(self)
        return number


class Codec:
    """Encoder and decoder for one BPE vocabulary, usually with byte fallback."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.bytes = np.zeros(256, dtype=np.int32)
        self.unknown = model.unk_id()
        self.strings: list[str] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value] = i
                # Bytes outside ASCII become characters only together.
                self.strings.append(chr(value) if value < 128 else chr(0xDC00 + value))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.strings.append(" ⁇ " if model.is_unknown(i) else "")
            else:
                ids[piece], self.rank[piece] = i, -model.get_score(i)
                self.strings.append(piece.replace(SPACE, " "))
        self.crosses = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ids)
        self._build_pieces(ids)
        self.cache = np.full(1 << 20, -1, dtype=np.int64), np.zeros(1 << 20, dtype=bool)
        self.forget()

    def forget(self) -> None:
        self.known = _Stretches()
        self.flat = np.zeros(0, dtype=np.int32)  # ids of all known stretches in a row
        self.starts = np.zeros(1, dtype=np.int64)

    def _last_merge(self, text: str) -> tuple[str, str] | None:
        """The two parts that merging neighbours, best rank and leftmost first, joins last to give ``text``."""
        parts = list(text)
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get(parts[i] + parts[i + 1], np.inf))
            if parts[best] + parts[best + 1] not in self.rank:
                return None
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts[0], parts[1]

    def _build_pieces(self, ids: dict[str, int]) -> None:
        """Arrays over the pieces that merging can produce, numbered from 0; one more number stands for any other character."""
        halves = {p: self._last_merge(p) for p in ids if len(p) > 1}
        made = [p for p in ids if len(p) == 1 or halves[p]]
        number = {p: i for i, p in enumerate(made)}
        self.piece_ids = np.array([ids[p] for p in made], dtype=np.int64)
        self.longest = max(2, *map(len, made))
        # For the search, characters count one more than their code, so that 0 can end a string.
        keys = np.zeros((len(made), self.longest), dtype=np.uint32)
        for row, piece in enumerate(made):
            keys[row, :len(piece)] = np.frombuffer(piece.encode("utf-32-le"), dtype=np.uint32) + 1
        self.keys, self.sizes = keys, np.array([len(p) for p in made])
        self.single = np.full(0x110001, len(made), dtype=np.int32)
        self.single[keys[self.sizes == 1, 0] - 1] = np.flatnonzero(self.sizes == 1)
        # All ways to put a piece together from two others, with its rank.
        joins = sorted((number[p[:i]] * (len(made) + 1) + number[p[i:]], self.rank[p])
                       for p in made for i in range(1, len(p)) if p[:i] in number and p[i:] in number)
        self.join_keys = np.array([k for k, _ in joins] + [np.iinfo(np.int64).max])
        self.join_ranks = np.array([r for _, r in joins] + [np.inf])

        def edge(side: int) -> tuple[np.ndarray, np.ndarray]:
            """For each piece the parts that lay at its right (1) or left (0) end while it was merged, and the rank that ended each."""
            rows = []
            for piece in made:
                row = [(number[piece], np.inf)]
                while len(piece) > 1 and halves[piece] and halves[piece][side] in number:
                    row.append((number[halves[piece][side]], self.rank[piece]))
                    piece = halves[piece][side]
                rows.append(row)
            parts = np.full((len(made) + 1, max(map(len, rows))), -1)
            until = np.zeros(parts.shape)
            for i, row in enumerate(rows):
                parts[i, :len(row)], until[i, :len(row)] = zip(*row)
            return parts, until

        self.right_end, self.left_end = edge(1), edge(0)

    def _check_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of two neighbouring pieces gives just these two.

        It doesn't if, at some time, the parts at the border join before
        either is used up on its own side; of equal ranks the leftmost goes first."""
        apart = np.ones(len(left), dtype=bool)
        (right_parts, right_until), (left_parts, left_until) = self.right_end, self.left_end
        for i in range(right_parts.shape[1]):
            rows = np.flatnonzero(right_parts[left, i] >= 0)
            for j in range(left_parts.shape[1]):
                rows = rows[left_parts[right[rows], j] >= 0]
                if not len(rows):
                    break
                a, b = left[rows], right[rows]
                key = right_parts[a, i] * (len(self.sizes) + 1) + left_parts[b, j]
                place = np.searchsorted(self.join_keys, key)
                rank = np.where(self.join_keys[place] == key, self.join_ranks[place], np.inf)
                joined = (rank < right_until[a, i]) & (rank <= left_until[b, j]) & (rank < np.inf)
                apart[rows[joined]] = False
        return apart

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:func:`_check_apart` with a memory for frequent pairs."""
        keys, values = self.cache
        pair = left.astype(np.int64) * (len(self.sizes) + 1) + right
        slot = (pair * 0x9E3779B1 >> 12) & (len(keys) - 1)
        result = values[slot]
        missing = np.flatnonzero(keys[slot] != pair)
        if len(missing):
            fresh, where = np.unique(pair[missing], return_inverse=True)
            checked = self._check_apart(fresh // (len(self.sizes) + 1), fresh % (len(self.sizes) + 1))
            result[missing] = checked[where]
            slot = (fresh * 0x9E3779B1 >> 12) & (len(keys) - 1)
            slot, first = np.unique(slot, return_index=True)
            keys[slot], values[slot] = fresh[first], checked[first]
        return result

    def _occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(end, piece) of every place where a piece of two or more characters occurs, by end, then length."""
        padded = np.concatenate([codes + 1, np.zeros(self.longest, dtype=np.uint32)]).astype(np.uint32)
        name = f"U{self.longest}"
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[:len(codes)]
        suffixes = np.ascontiguousarray(windows).view(name).ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        long = np.flatnonzero(self.sizes > 1)
        low = self.keys[long]
        high = np.where(low > 0, low, 0x7FFFFFFF).astype(np.uint32)
        first = np.searchsorted(suffixes, np.ascontiguousarray(low).view(name).ravel(), "left")
        counts = np.searchsorted(suffixes, np.ascontiguousarray(high).view(name).ravel(), "right") - first
        places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        pieces = np.repeat(long, counts)
        ends = order[places] + self.sizes[pieces]
        by_end = np.argsort(ends * (self.longest + 1) + self.sizes[pieces], kind="stable")
        return ends[by_end], pieces[by_end]

    def _learn(self, stretches: Sequence[str]) -> None:
        """Encode new stretches, all in one index; they keep their order."""
        text = "".join(stretches)
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        sizes = np.fromiter(map(len, stretches), dtype=np.int64, count=len(stretches))
        starts = np.cumsum(sizes) - sizes
        ends, pieces = self._occurrences(codes)
        limits = np.searchsorted(ends, np.arange(len(codes) + 2), "left")
        other = len(self.sizes)
        # By end position: last piece of the prefix's encoding, its length, and the number of pieces.
        last, length, count = self.single[codes], np.ones(len(codes), dtype=np.int64), np.ones(len(codes), dtype=np.int64)
        by_size = np.argsort(-sizes, kind="stable")
        active = np.searchsorted(-sizes[by_size], -np.arange(1, sizes.max(initial=0) + 1), "right")
        for done, n in enumerate(active.tolist(), start=1):
            # Relax all edges that end here, longest first; one at most extends its prefix's encoding.
            end = starts[by_size[:n]] + done
            edge = limits[end + 1] - 1
            while True:
                is_open = edge >= limits[end]
                end, edge = end[is_open], edge[is_open]
                if not len(end):
                    break
                piece = pieces[edge]
                size = self.sizes[piece]
                # Edges may reach back into the stretch before.
                whole, inside = size == done, size < done
                fits = whole.copy()
                fits[inside] = self._stay_apart(last[end[inside] - size[inside] - 1], piece[inside])
                at = end[fits] - 1
                last[at], length[at] = piece[fits], size[fits]
                end, edge = end[~fits], edge[~fits] - 1
            at = starts[by_size[:n]] + done - 1
            longer = at[length[at] < done]
            count[longer] = count[longer - length[longer]] + 1
        numbers = count[starts + sizes - 1] if len(sizes) else sizes
        stops = np.cumsum(numbers)
        result = np.zeros(int(numbers.sum()), dtype=np.int64)
        at, slot, left = starts + sizes - 1, stops - 1, sizes.copy()
        while len(at):
            # A character without a piece is kept as its negative code for now.
            result[slot] = np.where(last[at] == other, -codes[at].astype(np.int64) - 1, self.piece_ids[np.minimum(last[at], other - 1)])
            left = left - length[at]
            at, slot = at - length[at], slot - 1
            at, slot, left = at[left > 0], slot[left > 0], left[left > 0]
        self._store(result, numbers)

    def _store(self, result: np.ndarray, numbers: np.ndarray) -> None:
        """Keep the ids of new stretches, with characters outside the vocabulary spelt in bytes."""
        outside = np.flatnonzero(result < 0)
        if len(outside):
            spelt = [self.bytes[list(chr(-c - 1).encode())] if self.bytes.any() else np.array([self.unknown])
                     for c in result[outside].tolist()]
            width = np.ones(len(result), dtype=np.int64)
            width[outside] = list(map(len, spelt))
            stretch = np.repeat(np.arange(len(numbers)), numbers)
            numbers = np.bincount(stretch, width, len(numbers)).astype(np.int64)
            is_spelt = np.repeat(result < 0, width)
            result = np.repeat(result, width)
            result[is_spelt] = np.concatenate(spelt)
        self.flat = np.concatenate([self.flat, result.astype(np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(numbers)])

    def _cut(self, text: str | None) -> list[str]:
        """Stretches that no piece crosses, each without the space mark that it begins with."""
        if not text:
            return []
        if self.crosses:
            return [text.replace(" ", SPACE)]
        if "  " not in text and SPACE not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [s[1:] for s in _STRETCH.findall(SPACE + text.replace(" ", SPACE))]

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's number of ids; null and empty texts have none."""
        if len(self.known) > MOST_REMEMBERED:
            self.forget()
        cut = [self._cut(t) for t in texts]
        used = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), dtype=np.int64)
        fresh, self.known.fresh = self.known.fresh, []
        begin = size = 0
        for i, stretch in enumerate(fresh):
            size += len(stretch) + 1
            if size > INDEXED_CHARS or i == len(fresh) - 1:
                self._learn([SPACE + s for s in fresh[begin:i + 1]])
                begin, size = i + 1, 0
        counts = self.starts[used + 1] - self.starts[used]
        stops = np.cumsum(counts)
        total = int(stops[-1]) if len(stops) else 0
        ids = self.flat[np.repeat(self.starts[used] - stops + counts, counts) + np.arange(total)]
        text_stops = np.cumsum([0] + [len(stretches) for stretches in cut])
        return ids, np.diff(np.concatenate([[0], stops])[text_stops])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids; bytes that form no character become U+FFFD."""
        text = "".join(map(self.strings.__getitem__, ids))
        text = text[1:] if text.startswith(" ") else text
        if text.isascii():
            return text
        return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


_codecs: dict[str, Codec] = {}


def codec(model_file: str) -> Codec:
    """One codec per Python worker and file."""
    if model_file not in _codecs:
        _codecs[model_file] = Codec(model_file)
    return _codecs[model_file]


def encode_table(docs: DataFrame, model_file: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` with ``ids array<int>`` of the ``text`` column and ``restored``.

    ``restored`` tells whether decoding the ids gives the text again; only texts
    with a literal U+2581, which decodes as a space, aren't restored.  Whole
    texts are encoded.  Null and empty texts get an empty array.  The model file
    must be readable at ``model_file`` on every executor."""
    fields = docs.select(*keep).schema.add("ids", ArrayType(IntegerType())).add("restored", BooleanType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                texts = batch.column(len(keep)).to_pylist()
                ids, counts = own.encode(texts)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                restored = [own.decode(ids[a:b].tolist()) == (text or "")
                            for text, a, b in zip(texts, offsets[:-1].tolist(), offsets[1:].tolist())]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, type=pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], lists, pa.array(restored, type=pa.bool_())],
                                                 names=[*keep, "ids", "restored"])
        own.forget()  # the worker lives on

    return docs.select(*keep, F.col("text").alias("_encoded")).mapInArrow(encode, fields)


def decode_ids(ids: Column, model_file: str) -> Column:
    """The text of an id array column; a null array gives a null text."""

    @F.pandas_udf("string")
    def decode(column):
        own = codec(model_file)
        return column.map(lambda x: None if x is None else own.decode(x.tolist()))

    return decode(ids)


def default_model_file() -> str:
    """The 32k BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, restored)`` for every row of ``docs``, as :func:`encode_table` gives them."""
    return encode_table(docs, model_file).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "restored")


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return tokenized(read_table(spark, data_dir, "documents"), default_model_file())
