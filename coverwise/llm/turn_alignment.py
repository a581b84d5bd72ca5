"""Cheapest edits that make the turns of a conversation alternate.

A repaired conversation is empty, or an optional system turn followed by user
and assistant turns in pairs.  That target is one alternating string of any
length, so a Wagner-Fischer table aligns the turns with every length that can
pay off at once: an alignment costs 2 for each missing and 3 for each surplus
turn, and Ukkonen's band leaves out what the cost of a plain alignment already
rules out.  The equally cheap lengths are traced back and their audits compared.

Long conversations are aligned block by block.  All that one block needs to
know of the next ones is the cost to go from each state of the alternation, so
time and memory grow with the turns and not with their square.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

USER, ASSISTANT, SYSTEM, OTHER = range(4)  # roles of a turn, in its two lowest bits
MUST_GO, CUT_OFF = 4, 8  # a blank or repeated turn; a turn without a proper end, which costs 1 if it stays

DELETE, INSERT, REROLE = 3, 2, 2
BLOCK = 256
_NEVER = 1 << 28

# What comes next, between two turns: the user turn that begins a pair, the assistant turn that ends it, the first
# turn of all, or the user turn after a system turn, which must come.
NEXT_USER, NEXT_ASSISTANT, FIRST, AFTER_SYSTEM = range(4)
_AT_END = {NEXT_USER: "", NEXT_ASSISTANT: "I", FIRST: "", AFTER_SYSTEM: "II"}


class _Block:
    """Tables of one block: ``table[leave][i][m]`` is the least cost of turns ``i`` on if ``m`` target turns
    are still to come, after which ``leave`` comes next.  Insertions stand before a turn of the block."""

    def __init__(self, turns: bytes):
        code = np.frombuffer(turns, np.uint8)
        self.n = len(code)
        self.role = code & 3
        self.goes = (code & MUST_GO) > 0
        self.extra = ((code & CUT_OFF) > 0).astype(int)
        stay = ~self.goes
        self.left = np.concatenate([np.cumsum(stay[::-1])[::-1], [0]])  # turns that may stay, from each turn on
        role = self.role[stay]
        wrong = min(int((role != (np.arange(len(role)) + first) % 2).sum()) for first in (USER, ASSISTANT))
        # whatever comes before and after, two more insertions and a new role make the plainest alignment fit
        spare = int(self.extra[stay].sum()) + REROLE * wrong + 2 * INSERT + REROLE
        self.low, width = -(spare // DELETE), spare // DELETE + spare // INSERT + 1
        self.table = [self._fill(leave, width) for leave in (NEXT_USER, NEXT_ASSISTANT)]

    def _fill(self, leave: int, width: int) -> np.ndarray:
        """One table; column ``x`` of row ``i`` stands for ``m = left[i] + low + x``."""
        table = np.full((self.n + 1, width), _NEVER)
        table[self.n, -self.low] = 0
        step = np.arange(width)
        for i in range(self.n - 1, -1, -1):
            after = table[i + 1]
            if self.goes[i]:
                best = after + DELETE
            else:
                best = np.append(after[1:], _NEVER) + DELETE
                fits = (leave + self.left[i] + self.low + step) % 2 == self.role[i]
                best = np.minimum(best, after + np.where(fits, 0, REROLE) + self.extra[i])
            table[i] = np.minimum.accumulate(best - INSERT * step) + INSERT * step
        return table

    def cost(self, leave: int, i: int, m: int) -> int:
        x = m - int(self.left[i]) - self.low
        return int(self.table[leave][i, x]) if 0 <= x < self.table[leave].shape[1] else _NEVER

    def lengths(self, i: int, leave: int, first: int) -> list[int]:
        """Numbers of target turns, one at least, from turn ``i`` on that begin with ``first``."""
        low = int(self.left[i]) + self.low
        return [m for m in range(max(low, 1), low + self.table[leave].shape[1]) if (leave + m) % 2 == first]

    def trace(self, leave: int, i: int, m: int) -> str:
        """The ASCII-least of the cheapest audits from turn ``i`` on."""
        audit = []
        while i < self.n:
            cost = self.cost(leave, i, m)
            if self.cost(leave, i + 1, m) + DELETE == cost:
                audit.append("D")
                i += 1
            elif self.cost(leave, i, m - 1) + INSERT == cost:
                audit.append("I")
                m -= 1
            else:
                audit.append("K" if self.role[i] == (leave + m) % 2 else "R")
                i, m = i + 1, m - 1
        return "".join(audit)

    def ways(self, enter: int, to_go: list[int]) -> list[tuple[int, int, int, int, int]]:
        """(cost with all that follows, next state, kept system turn or -1, turn, length) of every way through."""
        found = []
        first = ASSISTANT if enter == NEXT_ASSISTANT else USER
        for leave in (NEXT_USER, NEXT_ASSISTANT):
            found += [(self.cost(leave, 0, m) + to_go[leave], leave, -1, 0, m) for m in self.lengths(0, leave, first)]
        # without any target turn, all turns go and the state stays
        found.append((DELETE * self.n + to_go[enter], enter, -1, self.n, 0))
        if enter == FIRST:
            for p in np.flatnonzero((self.role == SYSTEM) & ~self.goes).tolist():
                before = DELETE * p + int(self.extra[p])
                found.append((before + DELETE * (self.n - p - 1) + to_go[AFTER_SYSTEM], AFTER_SYSTEM, p, self.n, 0))
                found += [(before + self.cost(leave, p + 1, m) + to_go[leave], leave, p, p + 1, m)
                          for leave in (NEXT_USER, NEXT_ASSISTANT) for m in self.lengths(p + 1, leave, USER)]
        return found

    def audit(self, way: tuple[int, int, int, int, int]) -> str:
        _, leave, system, i, m = way
        if i == self.n and not m:
            return "D" * self.n if system < 0 else "D" * system + "K" + "D" * (self.n - system - 1)
        return ("D" * system + "K" if system >= 0 else "") + self.trace(leave, i, m)


_block = lru_cache(maxsize=64)(_Block)


def align_turns(turns: bytes) -> tuple[int, str]:
    """Least cost, and the ASCII-least audit of that cost: one letter for each edit, in order.

    ``turns`` has one byte for each turn: its role, with MUST_GO or CUT_OFF.  In
    the audit, K keeps a turn, R gives it the other role, D deletes it, and I
    inserts a turn.  No turns need no edits.
    """
    blocks = [turns[i:i + BLOCK] for i in range(0, len(turns), BLOCK)]
    to_go = [[INSERT * len(_AT_END[state]) for state in range(4)]]
    for block in reversed(blocks[1:]):
        to_go.append([min(_block(block).ways(state, to_go[-1]))[0] for state in range(4)])
    state, audits, total = FIRST, [], 0
    for number, block in enumerate(blocks):
        made = _block(block)
        ways = made.ways(state, to_go.pop())
        least = min(ways)[0]
        total = total if number else least
        audit, state = min((made.audit(way), way[1]) for way in ways if way[0] == least)
        audits.append(audit)
    return total, "".join(audits) + _AT_END[state]


def repaired_roles(turns: bytes, audit: str) -> list[tuple[int, int]]:
    """(number of the turn or -1 if inserted, role) of each turn of the repaired conversation."""
    made, i, first = [], 0, USER
    for edit in audit:
        if edit == "D":
            i += 1
            continue
        role = SYSTEM if not made and edit == "K" and turns[i] & 3 == SYSTEM else (first + len(made)) % 2
        first = ASSISTANT if role == SYSTEM else first
        made.append((-1 if edit == "I" else i, role))
        i += edit != "I"
    return made
