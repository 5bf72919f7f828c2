"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from ledgerlens.llm import jobs, repair

SOUND = re.compile(r"(s?(ua)+)?$")


def cheapest(roles, faults):
    """Least cost and first edits in ASCII order, by trying all edits in order of cost."""
    heap, found = [(0, "", 0, "")], []
    while heap and (not found or heap[0][0] <= found[0][0]):
        cost, edits, at, order = heapq.heappop(heap)
        if not re.match(r"s?(ua)*u?$", order):
            continue
        if at == len(roles) and SOUND.match(order):
            found.append((cost, edits))
        for role in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", at, order + role))
        if at < len(roles):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, order))
            if faults[at] in ("", "truncated"):
                kept = cost + 5 * (faults[at] == "truncated")
                heapq.heappush(heap, (kept, edits + "K", at + 1, order + (roles[at] or "?")))
                for role in "ua":
                    heapq.heappush(heap, (kept + 1, edits + "R", at + 1, order + role))
    return min(found)


def test_alignment_is_the_cheapest_one():
    rng = random.Random(2)
    for _ in range(1500):
        roles = rng.choices(["s", "u", "a", "a", "u", "t", ""], k=rng.randint(0, 7))
        faults = rng.choices(["", "", "", "blank", "duplicate", "truncated"], k=len(roles))
        assert repair.align(roles, faults) == cheapest(roles, faults)


def test_long_conversation_stays_sound():
    rng = random.Random(4)
    turns = [(rng.choice(["user", "assistant"]), f"{n}" + rng.choice("..,")) for n in range(3000)]
    faults = repair.faults_of(turns)
    cost, audit = repair.align([role[0] for role, _ in turns], faults)
    repaired = repair.apply_edits(turns, audit)
    assert SOUND.match("".join(role[0] for role, _ in repaired))
    assert cost == sum({"K": 0, "R": 1, "D": 2, "I": 5}[e] for e in audit) + 5 * sum(t[1].endswith(",") for t in repaired)


def test_conversations_with_odd_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 4, "assistant", "So."), (1, 4, "assistant", "So."),
        (2, None, None, None), (2, None, "user", "Hello."), (2, 3, "user", "Hm, "),
        (3, 1, "assistant", " \t"), (None, 7, "user", "A."), (None, 8, "assistant", "B!\n"),
    ]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id bigint, turn bigint, role string, text string, cost string, turns string")
    got = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    figures = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert figures(got[1]) == (2, 0, 1, 0, 1, 2, "KKKD")
    assert figures(got[2]) == (0, 1, 0, 1, 2, 6, "DDD")
    assert figures(got[3]) == (0, 1, 0, 0, 0, 2, "D") and got[3].repaired == []
    assert figures(got[None]) == (0, 0, 0, 0, 0, 0, "KK")
    assert [tuple(t) for t in got[None].repaired] == [("user", "A."), ("assistant", "B!\n")]
    digest = {r.conv_id: r.repaired_sha256 for r in jobs.digest_repairs(turns).collect()}
    assert digest[1] == hashlib.sha256(b"system:Be brief.\nuser:Why?\nassistant:So.").hexdigest()
    assert digest[2] == digest[3] == hashlib.sha256(b"").hexdigest()


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repair.repair_conversations(turns).collect() == []
