"""Repairing the turns of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn.  Turns may be kept, given another role, deleted or inserted,
each at a price; blank and repeated turns must go.

The cheapest repair is found by interval parsing.  The grammar is in Chomsky normal
form: a nonterminal stands for what takes a conversation from one state to another,
and derives two such stretches or a single turn, with insertions around it.  A span's
table holds the cheapest (cost, edits) of every nonterminal.  Any split of a span gives
the same table, so spans are joined in pairs by length: single turns, then two, four and
so on.  A conversation of any length is parsed in blocks by many tasks, whose tables
are joined the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.workspace import materialize

KEEP, REROLE, DELETE, INSERT = "KRDI"
PRICES = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_PRICE = 3  # for a turn that ends without a full stop and stays
BLOCK_BITS = 12  # turns of a block: 4,096

SPACE = " \t\n\x0b\x0c\r"
SOUND, TRUNCATED, BLANK, DUPLICATE = "stbd"

# States of a conversation: at its start, after the system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FINAL = (START, ASSISTANT)

# By (from, to): cost and edits of the cheapest way.
Table = dict[tuple[int, int], tuple[int, str]]


def _put(table: Table, way: tuple[int, int], cost: int, edits: str) -> None:
    if way not in table or (cost, edits) < table[way]:
        table[way] = (cost, edits)


def join_tables(left: Table, right: Table) -> Table:
    """The table of two neighbouring spans.

    Edits of equal cost are never the beginning of one another, so the best whole
    is made of the best parts."""
    joined: Table = {}
    for (start, middle), (cost, edits) in left.items():
        for end in range(4):
            rest = right.get((middle, end))
            if rest:
                _put(joined, (start, end), cost + rest[0], edits + rest[1])
    return joined


def _insertions() -> Table:
    """Ways through insertions alone."""
    table: Table = {(s, s): (0, "") for s in range(4)}
    for _ in range(3):
        for (start, middle), (cost, edits) in list(table.items()):
            for role in "ua":
                if (middle, role) in NEXT:
                    _put(table, (start, NEXT[middle, role]), cost + PRICES[INSERT], edits + INSERT)
    return table


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def turn_table(initial: str, fault: str) -> tuple:
    """Items of the table of one turn, by its role's initial and its fault."""
    table: Table = {(s, s): (PRICES[DELETE], DELETE) for s in range(4)}
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_PRICE if fault == TRUNCATED else 0
        for (start, role), end in NEXT.items():
            if role == initial:
                _put(table, (start, end), PRICES[KEEP] + extra, KEEP)
            if role != "s":
                _put(table, (start, end), PRICES[REROLE] + extra, REROLE)
    return tuple(join_tables(join_tables(INSERTIONS, table), INSERTIONS).items())


def join_spans(tables: Sequence[Table]) -> Table:
    """The table of neighbouring spans, joined in pairs from the shortest up."""
    tables = list(tables) or [INSERTIONS]
    while len(tables) > 1:
        pairs = [join_tables(a, b) for a, b in zip(tables[::2], tables[1::2])]
        tables = pairs + tables[len(pairs) * 2:]
    return tables[0]


@lru_cache(maxsize=1 << 14)
def span_text(initials: str, faults: str) -> str:
    """The table of a block of turns, written as text: from, to, cost and edits, joined by commas."""
    table = join_spans([dict(turn_table(i, f)) for i, f in zip(initials, faults)])
    return ",".join(f"{start}{end}{cost}{edits}" for (start, end), (cost, edits) in table.items())


def read_span(text: str) -> Table:
    table: Table = {}
    for cell in text.split(","):
        edits = cell.lstrip("0123456789")
        table[int(cell[0]), int(cell[1])] = (int(cell[2:len(cell) - len(edits)]), edits)
    return table


def best_repair(blocks: Sequence[str]) -> tuple[int, str]:
    """Cost and edits of the cheapest way from the start to a sound end; of equals, the first by ASCII."""
    table = join_spans([read_span(b) for b in blocks])
    return min(table[START, end] for end in FINAL)


def repaired_turns(initials: str, numbers: Sequence[int], edits: str) -> list[dict]:
    """Per turn of the repaired conversation, the number of its source (none: inserted) and its new role (none: kept)."""
    state, at, turns = START, 0, []
    for edit in edits:
        wanted = "a" if state == USER else "u"
        if edit != DELETE:
            role = initials[at] if edit == KEEP else wanted
            name = None if edit == KEEP else "assistant" if wanted == "a" else "user"
            turns.append({"number": None if edit == INSERT else numbers[at], "new_role": name})
            state = NEXT[state, role]
        at += edit != INSERT
    return turns


def _last_character(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` in order, with ``_at``, a number that rises along each conversation.

    Turns go by ``turn`` (null first), ties by role and text.  A conversation may
    lie in many partitions, also one made of copies of a single turn."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    keys = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("_begin"), F.col("_hash"), F.col("_copy")]
    rows = rows.select("*", F.left("text", F.lit(64)).alias("_begin"), F.xxhash64("text").alias("_hash"),
                       F.monotonically_increasing_id().alias("_copy"))
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys).drop("_begin", "_hash", "_copy")
    return materialize(rows.withColumn("_at", F.monotonically_increasing_id()), "ordered_turns")


def with_faults(ordered: DataFrame) -> DataFrame:
    """``(conv_id, turn, _at, initial, fault)`` for every turn: its role's initial and its first fault."""
    last = _last_character(F.col("text"))
    rows = ordered.select("conv_id", "turn", "_at", F.left("role", F.lit(1)).alias("initial"), last.alias("_last"),
                          F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("_said"))
    first = rows.where("_last <> ''").groupBy("conv_id", "_said").agg(F.min("_at").alias("_at")).select("_at", F.lit(True).alias("_first"))
    fault = (F.when(F.col("_last") == "", BLANK).when(F.col("_first").isNull(), DUPLICATE)
             .when(F.col("_last").isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    return rows.join(first, "_at", "left").select("conv_id", "turn", "_at", known.alias("initial"), fault.alias("fault"))


@dataclass
class Repair:
    """``report``: one row per conversation; ``turns``: the repaired conversations, turn by turn."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find and mend the faults of ``turns(conv_id, turn, role, text, ...)``.

    ``report(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` counts
    missing turn numbers, turns by their first fault, and neighbours whose roles don't
    follow one another; ``audit`` holds the initials of the edits in order.
    ``turns(conv_id, place, role, text)`` are the repaired conversations.

    Null roles and texts count as one space.  Repeated rows are duplicates of the
    first one.  Rows with a null ``conv_id`` form one conversation.  Other columns are
    ignored; an empty table gives no conversations."""
    ordered = ordered_turns(turns)
    faults = materialize(with_faults(ordered), "turn_faults")

    @F.pandas_udf("string")
    def parse(initials: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series(list(map(span_text, initials, found)))

    @F.pandas_udf("cost long, audit string")
    def choose(blocks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(best_repair, blocks)), columns=["cost", "audit"])

    @F.pandas_udf("array<struct<number: long, new_role: string>>")
    def apply(initials: pd.Series, numbers: pd.Series, audit: pd.Series) -> pd.Series:
        return pd.Series(list(map(repaired_turns, initials, numbers, audit)))

    def joined(column: str) -> Column:
        return F.array_join(F.col(f"rows.{column}"), "")

    blocks = faults.groupBy("conv_id", F.shiftright("_at", BLOCK_BITS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("_at", "initial", "fault"))).alias("rows"))
    blocks = blocks.select("conv_id", "block", F.col("rows._at").alias("numbers"), joined("initial").alias("initials"), joined("fault").alias("faults"))
    blocks = blocks.withColumn("table", parse("initials", "faults"))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "numbers", "initials", "faults", "table"))).alias("rows"))
    whole = whole.select("conv_id", F.flatten("rows.numbers").alias("numbers"), joined("initials").alias("initials"),
                         joined("faults").alias("faults"), choose("rows.table").alias("best"))
    whole = materialize(whole.select("conv_id", "numbers", "initials", "faults", "best.*"), "conversation_repairs")

    per_turn = faults.groupBy("conv_id", "turn").agg(F.lit(1).alias("one"))
    gaps = per_turn.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    count = lambda fault: F.regexp_count("faults", F.lit(fault)).cast("long")
    legal = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    report = whole.join(gaps, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", F.col("gaps").cast("long").alias("gaps"), count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"),
        count(TRUNCATED).alias("truncated"), (F.length("initials") - 1 - legal).cast("long").alias("illegal"), "cost", "audit")

    mended = whole.select("conv_id", F.posexplode(apply("initials", "numbers", "audit")).alias("place", "made"))
    mended = mended.select("conv_id", "place", "made.*")
    kept = mended.where("number is not null").join(ordered.select(F.col("_at").alias("number"), "role", "text"), "number").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = mended.where("number is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return Repair(report, kept.unionByName(inserted))


def turn_digests(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, place, role, text)`` -> ``(conv_id, sha256)`` of ``role:text`` in order, joined by newlines.

    Turns stream through the digest, so a task holds none of them for long."""
    kind = pa.int64() if dict(turns.dtypes)["conv_id"] == "bigint" else pa.string()
    rows = turns.select(F.col("conv_id") if kind == pa.int64() else F.col("conv_id").cast("string"), "place",
                        F.concat_ws(":", "role", "text").cast("binary").alias("said"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "said")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, hasher = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, said in zip(batch.column(0).to_pylist(), batch.column(1)):
                if hasher is None or conv != own:
                    if hasher is not None:
                        ids.append(own)
                        digests.append(hasher.hexdigest())
                    own, hasher = conv, hashlib.sha256()
                else:
                    hasher.update(b"\n")
                hasher.update(said.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if hasher is not None:
            yield pa.RecordBatch.from_arrays([pa.array([own], kind), pa.array([hasher.hexdigest()])], ["conv_id", "sha256"])

    return rows.mapInArrow(digest, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, sha256 string")
