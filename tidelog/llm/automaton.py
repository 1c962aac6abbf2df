"""Regular expressions compiled into one deterministic automaton over bytes.

Supported syntax: literals, ``\\`` escapes (``\\xHH`` and punctuation), classes
with ranges and ``^``, ``.`` (any byte but a line feed), groups, ``|`` and the
repeats ``? * + {m} {m,} {m,n}``.  That is enough for credential patterns, which
have no anchors or back-references.
"""

from __future__ import annotations

import re
from collections import defaultdict

_REPEAT = re.compile(r"\{(\d+)(,?)(\d*)\}")


class _Fragments:
    """A nondeterministic automaton built fragment by fragment from parsed patterns."""

    def __init__(self) -> None:
        self.free: dict[int, list[int]] = defaultdict(list)  # moves that read nothing
        self.moves: dict[int, tuple[frozenset[int], int]] = {}  # one move on a set of bytes
        self.size = 0

    def state(self) -> int:
        self.size += 1
        return self.size - 1

    def add(self, pattern: str, start: int, ignore_case: bool) -> int:
        """Append ``pattern`` behind ``start``; returns the state reached at its end."""
        self.pattern, self.at, self.fold = pattern, 0, ignore_case
        end = self._choice(start)
        if self.at != len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")
        return end

    def _peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def _choice(self, start: int) -> int:
        ends = [self._sequence(start)]
        while self._peek() == "|":
            self.at += 1
            ends.append(self._sequence(start))
        end = self.state()
        for each in ends:
            self.free[each].append(end)
        return end

    def _sequence(self, start: int) -> int:
        while self._peek() not in ("", "|", ")"):
            begin = self.at
            fresh = self.state()
            self.free[start].append(fresh)
            end = self._item(fresh)
            least, most = self._repeat()
            after = self.at
            start = self._repeated(begin, fresh, end, least, most)
            self.at = after
        return start

    def _repeat(self) -> tuple[int, int | None]:
        mark = self._peek()
        if mark in ("?", "*", "+") and mark:
            self.at += 1
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[mark]
        if found := _REPEAT.match(self.pattern, self.at):
            self.at = found.end()
            least = int(found[1])
            return least, (int(found[3]) if found[3] else None) if found[2] else least
        return 1, 1

    def _repeated(self, begin: int, first: int, end: int, least: int, most: int | None) -> int:
        """Copy the item parsed at ``begin`` until it occurs ``least`` to ``most`` times."""
        out = self.state()
        if least == 0:
            self.free[first].append(out)
        for count in range(1, max(least, most or 1)):
            if count >= least:
                self.free[end].append(out)
            first = self.state()
            self.free[end].append(first)
            self.at = begin
            end = self._item(first)
        self.free[end].append(out)
        if most is None:
            self.free[end].append(first)
        return out

    def _item(self, start: int) -> int:
        mark = self._peek()
        self.at += 1
        if mark == "(":
            end = self._choice(start)
            if self._peek() != ")":
                raise ValueError(f"unclosed group in {self.pattern!r}")
            self.at += 1
            return end
        if mark == "[":
            accepted = self._class()
        elif mark == ".":
            accepted = set(range(256)) - {10}
        elif mark == "\\":
            accepted = {self._escape()}
        else:
            accepted = {ord(mark)}
        if self.fold:
            accepted |= {b ^ 32 for b in accepted if chr(b).isalpha() and b < 128}
        end = self.state()
        self.moves[start] = (frozenset(accepted), end)
        return end

    def _escape(self) -> int:
        mark = self._peek()
        self.at += 1
        if mark == "x":
            self.at += 2
            return int(self.pattern[self.at - 2 : self.at], 16)
        return {"n": 10, "t": 9, "r": 13}.get(mark, ord(mark))

    def _class(self) -> set[int]:
        accepted: set[int] = set()
        if inverted := self._peek() == "^":
            self.at += 1
        while (mark := self._peek()) != "]":
            self.at += 1
            low = self._escape() if mark == "\\" else ord(mark)
            if self._peek() == "-" and self.pattern[self.at + 1] != "]":
                self.at += 1
                mark = self._peek()
                self.at += 1
                accepted |= set(range(low, (self._escape() if mark == "\\" else ord(mark)) + 1))
            else:
                accepted.add(low)
        self.at += 1
        return set(range(256)) - accepted if inverted else accepted


class Automaton:
    """Transition rows of a minimal deterministic automaton.

    ``table[state][byte]`` is the next state, ``marks[state]`` the set of marks
    reached there.  State 0 is dead and ``start`` is where a scan begins.
    """

    def __init__(self, table: list[list[int]], marks: list[frozenset], start: int):
        self.table, self.marks, self.start = table, marks, start

    def rows(self) -> list[list]:
        """The table with each next state replaced by its own row, so that a scan is ``row = row[byte]``."""
        rows: list[list] = [[] for _ in self.table]
        for row, targets in zip(rows, self.table, strict=True):
            row.extend(rows[t] for t in targets)
        return rows


def compile_patterns(parts: list[list[tuple[str, object]]], ignore_case: list[bool], search: bool) -> Automaton:
    """One automaton for several patterns, each given as parts that leave a mark where they end.

    With ``search``, a match may begin at any byte and a state that has reached
    any pattern's end keeps it for the rest of the scan.
    """
    nfa = _Fragments()
    start = nfa.state()
    marked: dict[int, object] = {}
    for pattern, fold in zip(parts, ignore_case, strict=True):
        at = nfa.state()
        nfa.free[start].append(at)
        for text, mark in pattern:
            at = nfa.add(text, at, fold)
            marked[at] = mark
    finals = {at for at, mark in marked.items() if mark is not None}
    return _minimal(*_subsets(nfa, start, marked, finals if search else None))


def _subsets(nfa: _Fragments, start: int, marked: dict[int, object], absorbing: set[int] | None):
    """Subset construction; equivalent bytes are followed once."""
    reach_of: dict[int, frozenset[int]] = {}

    def reach(state: int) -> frozenset[int]:
        if state not in reach_of:
            seen, todo = {state}, [state]
            while todo:
                for n in nfa.free.get(todo.pop(), ()):
                    if n not in seen:
                        seen.add(n)
                        todo.append(n)
            reach_of[state] = frozenset(s for s in seen if s in nfa.moves or s in marked)
        return reach_of[state]

    accepted = {m[0] for m in nfa.moves.values()}
    kinds: dict[tuple[bool, ...], list[int]] = defaultdict(list)
    for byte in range(256):
        kinds[tuple(byte in a for a in accepted)].append(byte)
    first = reach(start)
    found = {frozenset(): 0, first: 1}
    todo, table = [first], {0: [0] * 256}
    while todo:
        states = todo.pop()
        row = [0] * 256
        for same in kinds.values():
            target: set[int] = set(first) if absorbing is not None else set()
            for s in states:
                if s in nfa.moves and same[0] in nfa.moves[s][0]:
                    target |= reach(nfa.moves[s][1])
            if absorbing is not None and (target | states) & absorbing:
                target = set(absorbing)
            key = frozenset(target)
            if key not in found:
                found[key] = len(found)
                todo.append(key)
            for byte in same:
                row[byte] = found[key]
        table[found[states]] = row
    marks = [frozenset()] * len(found)
    for states, number in found.items():
        marks[number] = frozenset(marked[s] for s in states if marked.get(s) is not None)
    return [table[i] for i in range(len(found))], marks


def _minimal(table: list[list[int]], marks: list[frozenset]) -> Automaton:
    """Merge states that no continuation tells apart, by refining a partition until it is stable."""
    group: list[int] = [0] * len(table)
    numbers: dict = {}
    for i, mark in enumerate(marks):
        group[i] = numbers.setdefault(mark, len(numbers))
    columns = sorted({tuple(row[b] for row in table) for b in range(256)})
    while True:
        names: dict = {}
        new = [names.setdefault((group[i], *(group[c[i]] for c in columns)), len(names)) for i in range(len(table))]
        if len(names) == len(set(group)):
            break
        group = new
    one_of = {g: i for i, g in reversed(list(enumerate(group)))}
    return Automaton(
        [[group[t] for t in table[one_of[g]]] for g in range(len(one_of))], [marks[one_of[g]] for g in range(len(one_of))], group[1]
    )
