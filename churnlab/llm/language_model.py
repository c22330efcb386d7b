"""Log-likelihood of whole documents under a gated recurrent language model.

The output softmax is factored by word classes: the network gives the chance of
the next word's class, and word counts of the whole training corpus give the
word's share of its class.  So the counted vocabulary can grow with the corpus
while the network stays small, and a network that has learnt nothing scores like
the counts alone.

The network is trained in numpy by backpropagation through windows of text, the
state carried from window to window.  Trainers work side by side, each on its own
share of the documents, and their weights are averaged after every round.  Every
training document is learnt from.
Scoring runs many documents abreast, each from its first word to its last.

Frequent words are known to every task.  Other words meet their counts in a join.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.llm.tables import numbered, read_table
from churnlab.workspace import materialize

# The token after a document's last word; no word is empty.
END = b""
LONGEST_WORD = 64  # bytes; longer words go by their digest
FREQUENT_WORDS = 1 << 17  # words whose counts every task knows
COUNTED_AT_ONCE = 1 << 19
REMEMBERED_WORDS = 1 << 16  # rarer words whose class a task remembers
# Classes: the end, the most frequent words alone, frequent endings, all others.
WORD_CLASSES = 62
ENDING_CLASSES = 64

HIDDEN = 32
# The network learns from all training words, split among rounds and trainers.  A
# trainer reads about TRAINER_WORDS a round; a small corpus is read again.
TRAINER_WORDS = 500_000
ROUNDS = 4
WINDOW = 32
TRAINING_LANES = 128
LEARNING_RATE = 4e-3
LARGEST_GRADIENT = 1.0
# Scoring: documents side by side, and words that are gathered before it starts.
LANES = 256
STEPS = 64
GATHERED_WORDS = 1 << 20
TEXTS_AT_ONCE = 200  # split into words together

SPACE = b" \t\n\v\f\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACE))
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def tokens_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z lower-cased, and the end."""
    words = text.lower().split() if text else []
    if words and max(map(len, words)) > LONGEST_WORD:
        words = [w if len(w) <= LONGEST_WORD else hashlib.sha256(w).hexdigest().encode() + b"\0" for w in words]
    words.append(END)
    return words


def count_tokens(docs: DataFrame) -> DataFrame:
    """``docs(text)`` -> ``(token, n)``, one row per distinct token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                              ["token", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens_of(text.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "token binary, n long")
    return found.groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class WordClasses:
    """The class of every possible word."""

    words: dict[bytes, int]
    endings: dict[bytes, int]

    @classmethod
    def choose(cls, frequent: Sequence[tuple[bytes, int]]) -> WordClasses:
        """From ``(word, count)`` pairs, most frequent first."""
        alone = [w for w, _ in frequent if w != END][:WORD_CLASSES]
        words = {w: i for i, w in enumerate([END, *alone])}
        endings: Counter = Counter()
        for word, n in frequent:
            if word not in words:
                endings[word[-2:]] += n
        best = sorted(endings, key=lambda e: (-endings[e], e))[:ENDING_CLASSES]
        return cls(words, {e: len(words) + i for i, e in enumerate(best)})

    @property
    def number(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, word: bytes) -> int:
        own = self.words.get(word)
        return self.endings.get(word[-2:], self.number - 1) if own is None else own


class TextClasses:
    """The classes of all words of a text, found in its bytes without making each word an object."""

    def __init__(self, classes: WordClasses):
        self.classes = classes
        # By the last two bytes; a word of one byte has white space before it.
        self.by_ending = np.full((256, 256), classes.number - 1, dtype=np.int16)
        for ending, own in classes.endings.items():
            self.by_ending[list(ending[:-1] or SPACE), ending[-1]] = own
        short = sorted((int.from_bytes(w, "little"), len(w), own) for w, own in classes.words.items() if 0 < len(w) <= 8 and b"\0" not in w)
        self.short = np.array([s[0] for s in short], dtype=np.uint64)
        self.short_length, self.short_class = np.array([s[1:] for s in short], dtype=np.int16).reshape(-1, 2).T
        self.other_lengths = sorted({len(w) for w in classes.words if w and (len(w) > 8 or b"\0" in w)})

    def of(self, text: bytes | None) -> np.ndarray:
        """The class of each of :func:`tokens_of`."""
        padded = b" " + (text or b"").lower() + b" " * 8
        marks = np.frombuffer(padded, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(_IS_SPACE[marks])) + 1
        starts, ends = edges[::2], edges[1::2]
        lengths = ends - starts
        found = np.zeros(len(starts) + 1, dtype=np.int16)  # the end has class 0
        found[:-1] = self.by_ending[marks[ends - 2], marks[ends - 1]]
        if len(self.short):
            first = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))[starts]
            first &= _FIRST_BYTES[np.minimum(lengths, 8)]
            place = np.minimum(np.searchsorted(self.short, first), len(self.short) - 1)
            same = np.flatnonzero((self.short[place] == first) & (self.short_length[place] == lengths))
            found[same] = self.short_class[place[same]]
        for i in np.flatnonzero((lengths > LONGEST_WORD) | np.isin(lengths, self.other_lengths)):
            found[i] = self.classes.of(tokens_of(padded[starts[i]:ends[i]])[0])
        return found


@dataclass
class WordCounts:
    """What scoring knows about the training corpus."""

    table: DataFrame  # (token, n): every distinct training token
    tokens: int
    distinct: int
    classes: WordClasses
    frequent: dict[bytes, float]  # log10(count + 0.5) of the most frequent tokens
    class_mass: np.ndarray  # counts by class; every word counts half a time more, and so does an unseen one

    @classmethod
    def of(cls, docs: DataFrame) -> WordCounts:
        table = materialize(count_tokens(docs), "token_counts")
        tokens, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        top = table.orderBy(F.desc("n"), "token").limit(FREQUENT_WORDS).toArrow()
        words, counts = top["token"].to_pylist(), top["n"].to_pylist()
        classes = WordClasses.choose(list(zip(words, counts)))

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mass = np.zeros(classes.number)
            for batch in batches:
                own = np.fromiter(map(classes.of, batch.column(0).to_pylist()), dtype=np.int64, count=len(batch))
                mass += np.bincount(own, batch.column(1).to_numpy() + 0.5, classes.number)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(classes.number)), pa.array(mass)], ["class", "mass"])

        mass = np.full(classes.number, 0.5)
        for row in table.select("token", "n").mapInArrow(weigh, "class long, mass double").groupBy("class").agg(F.sum("mass")).collect():
            mass[row[0]] += row[1]
        return cls(table, tokens, distinct, classes, dict(zip(words, np.log10(np.array(counts) + 0.5).tolist())), mass)


class _Numbers(dict):
    """Token -> its place among the frequent ones, or their number plus its class."""

    def __init__(self, classes: WordClasses, frequent: dict[bytes, float]):
        super().__init__(zip(frequent, range(len(frequent))))
        self.classes, self.frequent = classes, frequent

    def __missing__(self, token: bytes) -> int:
        value = len(self.frequent) + self.classes.of(token)
        if len(self) < len(self.frequent) + REMEMBERED_WORDS:  # the first ones met tend to come again
            self[token] = value
        return value

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """By number: log10(count + 0.5), 0 where only a join can tell, and the class."""
        logs = np.array([*self.frequent.values(), *[0.0] * self.classes.number])
        own = [*map(self.classes.of, self.frequent), *range(self.classes.number)]
        return logs, np.array(own, dtype=np.int16)


def _next_state(own: np.ndarray, u: np.ndarray, state: np.ndarray, recalled: np.ndarray | None = None) -> np.ndarray:
    """The state after one step, a column a lane, from the words' inputs ``own`` and the weighted state ``u``.

    ``own`` then holds the two gates and the new state; ``recalled`` takes what the second gate let through or not."""
    gates, new = own[:2 * HIDDEN], own[2 * HIDDEN:]
    gates += u[:2 * HIDDEN]
    np.exp(gates, out=gates)
    gates += 1
    np.reciprocal(gates, out=gates)
    if recalled is not None:
        recalled[:] = u[2 * HIDDEN:]
    u = np.multiply(u[2 * HIDDEN:], gates[HIDDEN:], out=u[2 * HIDDEN:])
    new += u
    np.tanh(new, out=new)
    state = state - new
    state *= gates[:HIDDEN]
    state += new
    return state


@dataclass
class RecurrentNetwork:
    """One gated recurrent layer over word classes.

    ``weights`` holds the parts one after the other: for every class its input to
    the two gates and the new state, the same for the state before, and the output
    layer with its bias."""

    weights: np.ndarray
    classes: int

    @classmethod
    def start(cls, class_mass: np.ndarray, seed: int = 5) -> RecurrentNetwork:
        """Small random weights; the output bias alone gives the class frequencies."""
        c = len(class_mass)
        own = np.random.default_rng(seed).normal(0, 0.1, c * 3 * HIDDEN + HIDDEN * 3 * HIDDEN + HIDDEN * c + c)
        own[-c * (HIDDEN + 1):-c] = 0.0
        own[-c:] = np.log(class_mass / class_mass.sum())
        return cls(own.astype(np.float32), c)

    def parts(self, flat: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs by class, recurrent weights, and the output layer with its bias as last row."""
        flat, c, h = self.weights if flat is None else flat, self.classes, HIDDEN
        a, b = c * 3 * h, (c + h) * 3 * h
        return flat[:a].reshape(c, 3 * h), flat[a:b].reshape(h, 3 * h), flat[b:].reshape(h + 1, c)

    def running_parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts for running many lanes abreast, a column each: inputs, recurrent weights and output layer.

        Gates have their sign turned, as their exponential needs it.  The output bias
        is lowered where logits could exceed 80, which changes no chance and keeps every
        exponential finite: states lie in [-1, 1]."""
        inputs, recurrent, output = self.parts()
        sign = np.repeat(np.array([-1, 1], dtype=self.weights.dtype), [2 * HIDDEN, HIDDEN])
        outward = np.ascontiguousarray(output.T)
        outward[:, -1] -= max(0.0, float((np.abs(output[:-1]).sum(axis=0) + output[-1]).max()) - 80)
        return inputs * sign, np.ascontiguousarray((recurrent * sign).T), outward

    def room(self, steps: int, lanes: int) -> np.ndarray:
        """Memory for :meth:`gradient`; windows that share it needn't ask the system for new pages each time."""
        return np.empty((steps, 6 * HIDDEN + 1, lanes), dtype=self.weights.dtype)

    def gradient(self, ids: np.ndarray, state: np.ndarray, room: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the mean loss over a window ``ids[time, lane]``, and the state after it."""
        inputs, onward, outward = self.running_parts()
        _, recurrent, output = self.parts()
        flat = np.zeros_like(self.weights)
        d_inputs, d_recurrent, d_output = self.parts(flat)
        h, (steps, lanes), kind = HIDDEN, ids.shape, flat.dtype
        alive, lane = (ids != 0).astype(kind), np.arange(lanes)
        room = self.room(steps, lanes) if room is None else room[:steps]
        own, d_before, recalled, before = np.split(room, [3 * h, 4 * h, 5 * h], axis=1)
        before[:, h] = 1  # meets the output bias
        chance = np.empty((self.classes, lanes), dtype=kind)
        state = state.T
        for t, now in enumerate(ids):
            before[t, :h] = state
            np.matmul(outward, before[t], out=chance)
            np.exp(chance, out=chance)
            chance *= 1 / (chance.sum(axis=0) * kind.type(ids.size))
            chance[now, lane] -= kind.type(1 / ids.size)
            d_output += before[t] @ chance.T
            np.matmul(output[:h], chance, out=d_before[t])
            own[t] = inputs.take(now, axis=0).T
            state = _next_state(own[t], onward @ before[t, :h], before[t, :h], recalled[t])
            state *= alive[t]
        d_state = np.zeros((h, lanes), dtype=kind)
        d_own, d_u = np.empty((2, 3 * h, lanes), dtype=kind)
        word = np.zeros((lanes, self.classes), dtype=kind)  # 1 at each lane's class
        by_class = np.zeros((3 * h, self.classes), dtype=kind)
        for t in range(steps - 1, -1, -1):
            keep, reset, new, old = own[t, :h], own[t, h:2 * h], own[t, 2 * h:], before[t, :h]
            d_state *= alive[t]
            kept = d_state * keep
            d_new = np.subtract(d_state, kept, out=d_own[2 * h:])
            old_kept = (old - new) * kept
            np.multiply(old_kept, 1 - keep, out=d_own[:h])
            d_new *= 1 - new * new
            d_recalled = np.multiply(d_new, reset, out=d_u[2 * h:])
            np.multiply(d_recalled, recalled[t] * (1 - reset), out=d_own[h:2 * h])
            d_u[:2 * h] = d_own[:2 * h]
            word[lane, ids[t]] = 1
            by_class += d_own @ word
            word[lane, ids[t]] = 0
            d_recurrent += old @ d_u.T
            d_state = recurrent @ d_u
            d_state += kept
            d_state += d_before[t]
        d_inputs[:] = by_class.T
        return flat, state.T

    def learn(self, ids: np.ndarray, rate: float) -> None:
        """One pass over a stream of class ids in which every document ends with class 0."""
        lanes = max(1, min(TRAINING_LANES, len(ids) // WINDOW))
        steps = -(-len(ids) // lanes)
        # The last lane is filled up with the first words.
        streams = np.ascontiguousarray(np.resize(ids, (lanes, steps)).T)
        state, room = np.zeros((lanes, HIDDEN), dtype=np.float32), self.room(WINDOW, lanes)
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for n, start in enumerate(range(0, steps, WINDOW), 1):
            gradient, state = self.gradient(streams[start:start + WINDOW], state, room)
            gradient *= min(1.0, LARGEST_GRADIENT / (float(np.linalg.norm(gradient)) + 1e-9))
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient * gradient - second)
            self.weights -= rate * (first / (1 - 0.9**n)) / (np.sqrt(second / (1 - 0.99**n)) + 1e-7)

    def log_chances(self, documents: Sequence[np.ndarray]) -> list[float]:
        """Natural log chance of each document's classes, in the order given.

        Documents queue up in ``LANES`` lanes of similar length, so a very long one
        runs beside many others."""
        lanes: list[list[int]] = [[] for _ in range(min(LANES, len(documents)))]
        load = [(0, i) for i in range(len(lanes))]
        for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
            words, lane = heapq.heappop(load)
            lanes[lane].append(i)
            heapq.heappush(load, (words + len(documents[i]), lane))
        streams = [np.concatenate([documents[i] for i in lane]) for lane in lanes]
        order = sorted(range(len(lanes)), key=lambda i: -len(streams[i]))
        lanes, streams = [lanes[i] for i in order], [streams[i] for i in order]
        found = [np.empty(len(s), dtype=np.float32) for s in streams]
        inputs, onward, outward = self.running_parts()
        h, active = HIDDEN, len(lanes)
        state = np.ones((h + 1, active), dtype=inputs.dtype)  # the last row meets the output bias
        state[:h] = 0
        for start in range(0, len(streams[0]) if streams else 0, STEPS):
            while len(streams[active - 1]) <= start:
                active -= 1
            state = np.ascontiguousarray(state[:, :active])
            ids = np.zeros((active, STEPS), dtype=np.int64)
            for own, stream in zip(ids, streams):
                part = stream[start:start + STEPS]
                own[:len(part)] = part
            ids = np.ascontiguousarray(ids.T)
            alive, lane = (ids != 0).astype(inputs.dtype), np.arange(active)
            chances, totals = np.empty((2, *ids.shape), dtype=inputs.dtype)
            logits, words = np.empty((self.classes, active), dtype=inputs.dtype), np.empty((3 * h, active), dtype=inputs.dtype)
            for t, now in enumerate(ids):
                np.matmul(outward, state, out=logits)
                chances[t] = logits[now, lane]
                np.exp(logits, out=logits).sum(axis=0, out=totals[t])
                words[:] = inputs.take(now, axis=0).T
                np.multiply(_next_state(words, onward @ state[:h], state[:h]), alive[t], out=state[:h])
            for row, values in zip((chances - np.log(totals)).T, found):
                part = values[start:start + STEPS]
                part[:] = row[:len(part)]
        result = [0.0] * len(documents)
        for lane, values in zip(lanes, found):
            starts = np.cumsum([0] + [len(documents[i]) for i in lane[:-1]])
            for i, total in zip(lane, np.add.reduceat(values.astype(np.float64), starts)):
                result[i] = float(total)
        return result


def learning_parts(docs: DataFrame, counts: WordCounts, rounds: int) -> tuple[DataFrame, int]:
    """``docs(doc_id, text)`` -> ``(part, trainer, place, ids)``, the classes of every document's words, and the number of parts.

    A large corpus has a part for each round, a small one fewer."""
    parts = max(1, min(rounds, counts.tokens // TRAINER_WORDS))
    trainers = max(1, round(counts.tokens / parts / TRAINER_WORDS))
    classes = counts.classes

    @F.pandas_udf("binary")
    def class_ids(texts: pd.Series) -> pd.Series:
        own = TextClasses(classes)
        return pd.Series([own.of(t).tobytes() for t in texts])

    share = F.pmod(F.xxhash64(F.lit(4), "doc_id", "text"), F.lit(parts * trainers))
    return docs.select((share % parts).alias("part"), F.floor(share / parts).alias("trainer"), F.xxhash64(F.lit(5), "doc_id", "text").alias("place"),
                       class_ids(F.col("text").cast("binary")).alias("ids")), parts


def train_network(docs: DataFrame, counts: WordCounts, rounds: int = ROUNDS) -> RecurrentNetwork:
    """Fit the network on all of ``docs(doc_id, text)``: a large corpus is read once, a small one several times."""
    network = RecurrentNetwork.start(counts.class_mass)
    rows, parts = learning_parts(docs, counts, rounds)
    rows = materialize(rows, "language_classes")
    for number in range(rounds):
        weights, size = network.weights, network.classes
        rate = LEARNING_RATE * (1 - number / rounds)

        def learn(share: pd.DataFrame) -> pd.DataFrame:
            own = RecurrentNetwork(weights.copy(), size)
            ids = np.frombuffer(b"".join(share.sort_values("place")["ids"]), dtype=np.int16).astype(np.int64)
            own.learn(np.tile(ids, max(1, TRAINER_WORDS // len(ids))), rate)
            return pd.DataFrame({"weights": [own.weights]})

        part = rows.where(F.col("part") == number % parts)
        learnt = materialize(part.groupBy("trainer").applyInPandas(learn, "weights array<float>"), "language_weights")
        mean = learnt.select(F.posexplode("weights")).groupBy("pos").agg(F.avg("col").alias("w")).orderBy("pos").toArrow()
        if len(mean):
            network = RecurrentNetwork(mean["w"].to_numpy().astype(np.float32), size)
    return network


def score_documents(docs: DataFrame, counts: WordCounts, network: RecurrentNetwork) -> DataFrame:
    """``docs(text, ...)`` -> its other columns and ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    ``n_known`` counts tokens of the training corpus.  ``base_score`` is the log10
    chance of the tokens by their counts alone, ``score`` the model's.  A null text
    counts as empty: it has an end only.  Repeated rows come back as they are."""
    others = [f for f in docs.schema.fields if f.name != "text"]
    classes, frequent = counts.classes, counts.frequent
    log_mass = np.log10(counts.class_mass)
    schema = T.StructType([*others, *T._parse_datatype_string(
        "_tokens long, _frequent long, _counted double, _class_part double, _rare array<struct<token: binary, n: long>>").fields])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Number of a token: below len(logs) for frequent ones, from there on by class.
        numbers = _Numbers(classes, frequent)
        logs, class_by_number = numbers.tables()
        waiting: list[pa.RecordBatch] = []
        documents: list[np.ndarray] = []
        words = 0

        def scored() -> Iterator[pa.RecordBatch]:
            chances = np.array(network.log_chances(documents)) / np.log(10)
            parts = np.array([c - log_mass[d].sum() for c, d in zip(chances, documents)], dtype=float)
            start = 0
            for batch in waiting:
                columns = batch.columns
                own = pa.array(parts[start:start + len(batch)])
                yield pa.RecordBatch.from_arrays([*columns[:-1], own, columns[-1]], schema.names)
                start += len(batch)

        for batch in (whole.slice(start, TEXTS_AT_ONCE) for whole in batches for start in range(0, len(whole), TEXTS_AT_ONCE)):
            sizes, common, counted, rare, rare_counts, stops = [], [], [], [], [], [0]
            for text in batch.column(len(others)):
                tokens = tokens_of(text.as_py())
                own = np.fromiter(map(numbers.__getitem__, tokens), dtype=np.int64, count=len(tokens))
                unknown = Counter([tokens[i] for i in np.flatnonzero(own >= len(frequent)).tolist()])
                documents.append(class_by_number[own])
                sizes.append(len(tokens))
                common.append(len(tokens) - unknown.total())
                counted.append(logs[own].sum())
                rare.extend(unknown)
                rare_counts.extend(unknown.values())
                stops.append(len(rare))
                words += len(tokens)
            rare_words = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(rare_counts, pa.int64())], ["token", "n"])
            # Taken, not sliced: a slice would keep the texts in memory.
            own_columns = [column.take(pa.array(range(len(batch)))) for column in batch.columns[:len(others)]]
            waiting.append(pa.RecordBatch.from_arrays(
                [*own_columns, pa.array(sizes, pa.int64()), pa.array(common, pa.int64()),
                 pa.array(counted, pa.float64()), pa.ListArray.from_arrays(pa.array(stops, pa.int32()), rare_words)],
                [*schema.names[:-2], schema.names[-1]]))
            if words > GATHERED_WORDS:
                yield from scored()
                waiting, documents, words = [], [], 0
        yield from scored()

    rows = numbered(docs.select(*[f.name for f in others], F.col("text").cast("binary")).mapInArrow(score, schema), "language_scores")
    rare = rows.select("_row", F.explode("_rare").alias("r")).select("_row", "r.*").join(
        counts.table.withColumnRenamed("n", "c"), "token", "left")
    c = F.coalesce("c", F.lit(0))
    sums = rare.groupBy("_row").agg(F.sum(F.col("n") * F.log10(c + 0.5)).alias("_rest"), F.sum(F.when(c > 0, F.col("n"))).alias("_found"))
    counted = F.col("_counted") + F.coalesce("_rest", F.lit(0.0))
    whole = float(np.log10(counts.tokens + 0.5 * (counts.distinct + 1)))
    return rows.join(sums, "_row", "left").select(
        *[f.name for f in others], F.col("_tokens").alias("n_tokens"), (F.col("_frequent") + F.coalesce("_found", F.lit(0))).alias("n_known"),
        (counted - F.col("_tokens") * whole).alias("base_score"), (counted + F.col("_class_part")).alias("score"))


def held_out(doc_id: Column) -> Column:
    """True for every fifth id by CRC-32: documents that nothing is learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def corpus_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, by word counts alone and by the recurrent model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    training = docs.where(~F.col("held_out"))
    counts = WordCounts.of(training)
    network = train_network(training, counts)
    return score_documents(docs, counts, network).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(counts.tokens).cast("long").alias("train_tokens"), "base_score", "score")
