"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from churnlab.llm import conversation_repair as repair


def cheapest(initials, faults):
    """Dijkstra's search over (turn, roles so far), cheapest and then ASCII-least edits first."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("(s?(ua)*u?)?", roles) or len(roles) > len(initials) + 3:
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", at, roles + role))
        if at < len(initials):
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if faults[at] in "st":
                extra = 3 * (faults[at] == "t")
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + initials[at]))
                for role in "ua":
                    heapq.heappush(queue, (cost + 3 + extra, edits + "R", at + 1, roles + role))


@pytest.mark.parametrize("seed", range(60))
def test_parser_finds_the_cheapest_and_first_repair(seed):
    rng = random.Random(seed)
    n = rng.randrange(0, 8)
    initials = "".join(rng.choice("suax" if seed % 2 else "ua") for _ in range(n))
    faults = "".join(rng.choice("sssstbd") for _ in range(n))
    cut = rng.randrange(0, n + 1)  # any division into blocks gives the same
    blocks = [repair.span_text(i, f) for i, f in ((initials[:cut], faults[:cut]), (initials[cut:], faults[cut:]))]
    assert repair.best_repair(blocks) == cheapest(initials, faults)


def test_repair_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK_BITS", 1)
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes.\n"), (1, 1, "assistant", "Yes.\n"), (1, 4, "user", "And"), (1, 5, "assistant", " \t"),
            (2, None, None, None), (2, 3, "system", "Be kind!"), (3, 7, "assistant", "Well?"),
            (None, 0, "user", "A."), (None, 1, "assistant", "B.")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, block int")
    done = repair.repair_conversations(turns.repartition(3))
    got = {r.conv_id: tuple(r)[1:] for r in done.report.collect()}
    assert got == {1: (2, 1, 1, 1, 1, *cheapest("uaaua", "ssdtb")), 2: (0, 1, 0, 0, 1, 8, "DD"),
                   3: (0, 0, 0, 0, 0, 3, "IK"), None: (0, 0, 0, 0, 0, 0, "KK")}
    texts = {}
    for r in sorted(done.turns.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[3] == ["user:", "assistant:Well?"] and texts[None] == ["user:A.", "assistant:B."] and 2 not in texts
    assert {r.conv_id: r.sha256 for r in repair.turn_digests(done.turns).collect()} == {
        k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}
    assert repair.repair_conversations(turns.limit(0)).report.count() == 0


def test_one_conversation_of_many_turns_and_copies(spark):
    rows = [(5, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(9000)] + [(5, 3, "assistant", "Turn 3.")] * 5000
    done = repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6))
    row = done.report.first()
    assert row.duplicate == 5000 and row.cost == 20000 and row.audit == "K" * 4 + "D" * 5000 + "K" * 8996
    assert done.turns.count() == 9000
