"""Finding secrets in texts with one automaton for all rules.

The rules' regular expressions are compiled together: an automaton of their positions, the
subset construction, and minimisation give one transition array, which is followed once per
byte whatever the number of rules. Some bytes, such as a line feed, lead back to the start
from every state, so no match spans them. They cut the bytes into independent stretches,
which numpy follows side by side. In a stretch where a rule fires, the rule's own
expression then fixes the exact spans.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.words import Texts, code_points, texts

#: Bytes after which a stretch may end at the next cutting byte.
STRETCH = 1024


class Rule(NamedTuple):
    """``head`` followed by at least ``least`` bytes of the class ``value``. Matches take the
    longest value; those with a shorter one are dropped, with the text they cover."""

    kind: str
    head: str
    value: str
    least: int
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6, True),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
)
MORE_RULES = (
    Rule("github", "gh(p|o|u|s|r)_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox(a|b|p|r|s)-", "[A-Za-z0-9-]", 10),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 10),
)


class _Positions:
    """Nondeterministic automaton of a regular expression: literals, ``\\xHH`` and escaped
    characters, classes, groups with ``|``, and the repeats ``? * + {n,}``."""

    def __init__(self):
        self.moves: list[tuple[frozenset[int], int]] = []  # per state: bytes, next state
        self.free: list[list[int]] = []  # per state: next states without a byte

    def state(self) -> int:
        self.moves.append((frozenset(), -1))
        self.free.append([])
        return len(self.free) - 1

    def add(self, pattern: str, any_case: bool) -> tuple[int, int]:
        """The first and last state of the pattern."""
        self.rest, self.any_case = pattern, any_case
        return self._choice()

    def _take(self) -> str:
        c, self.rest = self.rest[0], self.rest[1:]
        return c

    def _choice(self) -> tuple[int, int]:
        first, last = self.state(), self.state()
        while True:
            at = self.state()
            self.free[first].append(at)
            while self.rest and self.rest[0] not in "|)":
                at = self._repeated(at)
            self.free[at].append(last)
            if not self.rest or self._take() == ")":
                return first, last

    def _repeated(self, at: int) -> int:
        """Read one item and its repeat sign; ``at`` leads to it."""
        item = self.rest
        a, b = self._item()
        self.free[at].append(a)
        if many := re.match(r"\{(\d+),\}", self.rest):
            after, item = self.rest[many.end() :], item[: len(item) - len(self.rest)]
            for _ in range(int(many[1]) - 1):
                self.rest = item
                a, next_b = self._item()
                self.free[b].append(a)
                b = next_b
            self.free[b].append(a)
            self.rest = after
        elif self.rest and self.rest[0] in "?*+":
            sign = self._take()
            if sign in "*+":
                self.free[b].append(a)
            if sign in "?*":
                end = self.state()
                self.free[b].append(end)
                self.free[at].append(end)
                return end
        return b

    def _item(self) -> tuple[int, int]:
        c = self._take()
        if c == "(":
            return self._choice()
        if c == "[":
            body, _, self.rest = self.rest.partition("]")
            some = {b for b in range(256) if re.match(f"[{body}]", chr(b))}
        elif c == "\\":
            some = {int(self._take() + self._take(), 16) if (e := self._take()) == "x" else ord(e)}
        else:
            some = {ord(c)}
        if self.any_case:
            some |= {ord(x) for b in some if b < 128 for x in (chr(b).lower(), chr(b).upper())}
        a, b = self.state(), self.state()
        self.moves[a] = (frozenset(some), b)
        return a, b

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            new = [x for x in self.free[todo.pop()] if x not in seen]
            seen.update(new)
            todo += new
        return frozenset(x for x in seen if self.moves[x][0] or not self.free[x])


class Automaton:
    """Searches for all rules at once; it may fire where a value is still too short. ``table[state * 256 + byte]`` is the next state, 0 the
    start; ``fires[state]`` has bit ``i`` set where rule ``i`` matches up to here."""

    def __init__(self, rules: tuple[Rule, ...]):
        nfa = _Positions()
        # After a head, one byte of the value is enough to fire: counting further for every
        # place where a head might begin would multiply the states.
        ends = [nfa.add(f"{r.head}{r.value}{{{1 if r.head else r.least},}}", r.any_case) for r in rules]
        last = {b: i for i, (_, b) in enumerate(ends)}
        start = nfa.closure([a for a, _ in ends])
        # Bytes that no expression tells apart share a column.
        used = [m for m, _ in nfa.moves if m]
        kinds: dict[tuple, int] = {}
        column = np.array([kinds.setdefault(tuple(b in m for m in used), len(kinds)) for b in range(256)])
        sample = [int(np.argmax(column == k)) for k in range(len(kinds))]
        states, rows, fires = {start: 0}, [], []
        queue = [start]
        for now in queue:  # grows while it is read
            fires.append(sum(1 << last[x] for x in now if x in last))
            row = []
            for byte in sample:
                after = nfa.closure([nfa.moves[x][1] for x in now if byte in nfa.moves[x][0]]) | start
                if after not in states:
                    states[after] = len(states)
                    queue.append(after)
                row.append(states[after])
            rows.append(row)
        rows, fires = np.array(rows), np.array(fires)
        # States are equal if they fire alike and lead to equal states.
        group = np.unique(fires, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([group, group[rows]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == group.max():
                break
            group = finer
        group = (group - group[0]) % (group.max() + 1)  # the start is state 0
        one = np.unique(group, return_index=True)[1]
        self.table = group[rows[one]][:, column].astype(np.int32).ravel()
        self.fires = fires[one].astype(np.int32)
        self.cuts = (self.table.reshape(-1, 256) == 0).all(axis=0)

    def stretches(self, part: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Starts of independent stretches, and after which positions one may end."""
        after = np.flatnonzero(self.cuts[part.data]) + 1
        begin = part.offsets[:-1][part.offsets[1:] > part.offsets[:-1]]
        at = np.searchsorted(after, np.arange(STRETCH, len(part.data), STRETCH))
        inner = after[at[at < len(after)]]
        return np.unique(np.concatenate([begin, inner[inner < len(part.data)]])), after

    def scan(self, part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut positions, and the byte positions and rule bits where rules fire."""
        starts, after = self.stretches(part)
        sizes = np.diff(np.append(starts, len(part.data)))
        order = np.argsort(-sizes)
        starts, sizes = starts[order], sizes[order]
        running = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
        state = np.zeros(len(starts), np.int32)
        places, bits = [], []
        for step, n in enumerate(running):
            at = starts[:n] + step
            state = self.table[state[:n] * 256 + part.data[at]]
            fired = self.fires[state]
            if fired.any():
                hit = np.flatnonzero(fired)
                places.append(at[hit])
                bits.append(fired[hit])
        none = np.zeros(0, np.int64)
        return after, np.concatenate([none, *places]), np.concatenate([none, *bits])


def find_secrets(docs: DataFrame, more_rules: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """Per row of ``docs(doc_id, text, ...)``: the number of spans of each base kind
    (``n_assign``, ``n_access``, ``n_hex``), ``spans`` (all of them and those of
    ``more_rules`` as ``kind:start:end`` in code points, by start and then rule, joined by
    commas) and ``base_sha256`` (digest of the same text for the base kinds alone).

    Spans of one kind do not overlap; spans of different kinds may. A null text counts as
    empty and has no spans; repeated rows are each scanned; other columns are ignored; an
    empty table gives an empty result."""
    rules = BASE_RULES + more_rules
    automaton = Automaton(rules)
    exact = [re.compile(f"{r.head}({r.value}+)".encode(), re.I if r.any_case else 0) for r in rules]

    def spans_of(part: Texts) -> dict[int, list[tuple[int, int, int]]]:
        after, places, bits = automaton.scan(part)
        if not len(places):
            return {}
        points, found = code_points(part.data), {}
        row = np.searchsorted(part.offsets, places, "right") - 1
        cut = np.searchsorted(after, places, "right")
        begin = np.maximum(np.where(cut > 0, after[np.maximum(cut - 1, 0)] if len(after) else 0, 0), part.offsets[row])
        for i, rule in enumerate(rules):
            hit = (bits >> i) & 1 == 1
            for a, r in np.unique(np.column_stack([begin[hit], row[hit]]), axis=0).tolist():
                k = np.searchsorted(after, a, "right")
                b = min(after[k] if k < len(after) else len(part.data), part.offsets[r + 1])
                for m in exact[i].finditer(part.data[a:b].tobytes()):
                    if len(m[m.lastindex]) >= rule.least:
                        found.setdefault(r, []).append((points[a + m.start()] - points[part.offsets[r]], i, points[a + m.end()] - points[part.offsets[r]]))
        return found

    def run(batches):
        for batch in batches:
            for part in texts(batch.column(1)):
                found, rows = spans_of(part), []
                for r in range(len(part)):
                    spans = sorted(found.get(r, ()))
                    text = [f"{rules[i].kind}:{a}:{b}" for a, i, b in spans]
                    base = ",".join(t for t, (_, i, _) in zip(text, spans) if i < len(BASE_RULES))
                    counts = (sum(i == k for _, i, _ in spans) for k in range(len(BASE_RULES)))
                    rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(text)))
                ids = batch.column(0).slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c) for c in zip(*rows))],
                    ["doc_id", *(f"n_{r.kind}" for r in BASE_RULES), "base_sha256", "spans"],
                )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
