"""Conversation repair against all edit scripts of small conversations; all turns are made up for these tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from coverwise.llm import turn_alignment
from coverwise.llm.turn_alignment import CUT_OFF, MUST_GO, align_turns, repaired_roles
from coverwise.llm.turn_repair import conversation_report, digest_conversations, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, audit string, mark int"


def cheapest_edits(turns):
    """Least (cost, audit) over all edit scripts, found edit by edit."""
    @lru_cache(None)
    def rest(i, state, inserted):
        found = [(0, "")] if i == len(turns) and state in ("first", "user") else []
        after, want = ("user", 1) if state == "assistant" else ("assistant", 0)
        if inserted < 3:
            cost, audit = rest(i, after, inserted + 1)
            found.append((cost + 2, "I" + audit))
        if i < len(turns):
            cost, audit = rest(i + 1, state, 0)
            found.append((cost + 3, "D" + audit))
            role, extra = turns[i] & 3, (turns[i] & CUT_OFF) > 0
            if not turns[i] & MUST_GO:
                cost, audit = rest(i + 1, after, 0)
                found.append((cost + extra, "K" + audit) if role == want else (cost + extra + 2, "R" + audit))
                if state == "first" and role == 2:
                    cost, audit = rest(i + 1, "after system", 0)
                    found.append((cost + extra, "K" + audit))
        return min(found, default=(10 ** 9, ""))

    return rest(0, "first", 0)


@pytest.mark.parametrize("block", [1, 2, 3, 256])
def test_alignment_finds_the_cheapest_and_least_audit(monkeypatch, block):
    monkeypatch.setattr(turn_alignment, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(1500):
        turns = bytes(rng.choice([0, 1, 0, 1, 2, 3]) | rng.choice([0, 0, 0, MUST_GO]) | rng.choice([0, 0, CUT_OFF])
                      for _ in range(rng.randint(0, 9)))
        cost, audit = align_turns(turns)
        assert (cost, audit) == cheapest_edits(turns)
        roles = "".join("uas"[role] for _, role in repaired_roles(turns, audit))
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"


def test_long_conversation_in_blocks():
    turns = b"\0\1" * 20_000
    assert align_turns(turns) == (0, "K" * 40_000)
    assert align_turns(turns[1:]) == (2, "I" + "K" * 39_999)


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes"), (1, 3, "user", " \t\n"),
            (1, 4, "user", "Hello?"), (1, 6, "user", "And now?"), (2, None, "assistant", "Late start."), (2, 7, None, "No role!"),
            (3, 5, "user", None), (None, 1, "user", "Stray?"), (None, 2, "assistant", "Indeed.\x85"), (4, 1, "", "One."),
            (5, 2, "user", "x" * 300_000 + "."), (5, 3, "assistant", "Same."), (5, 3, "assistant", "Same.")]
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    audits, repaired = repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {
        1: (1, 1, 1, 1, 2, 9, "KKKDDKI"), 2: (0, 0, 0, 0, 1, 4, "RR"), 3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 1, 0, 1, "KK"), 4: (0, 0, 0, 0, 0, 3, "D"), 5: (0, 0, 1, 0, 1, 3, "KKD")}
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[1] == ["system:Be brief.", "user:Hello?", "assistant:Yes", "user:And now?", "assistant:"]
    assert 3 not in lines
    digests = {r.conv_id: r.sha256 for r in digest_conversations(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(texts).encode()).hexdigest() for c, texts in lines.items()}


def test_named_conversations_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hi.", "", 0), (2, 1, "user", "Ho.", "", 0)], SCHEMA)
    nothing = ("", hashlib.sha256().hexdigest())
    report = conversation_report(turns.filter("conv_id = 1"), turns).collect()
    assert {r.conv_id: tuple(r)[6:] for r in report} == {
        1: (2, "KI", hashlib.sha256(b"user:Hi.\nassistant:").hexdigest()), 2: (0, *nothing)}
    assert conversation_report(turns.limit(0)).count() == 0
