"""One deterministic automaton for many patterns: subset construction, minimisation, transition arrays.

The automaton reads bytes backwards and reports, for every position, which
patterns have a match that begins there. All patterns cost one pass.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np

DIGITS, LOWER, UPPER = range(48, 58), range(97, 123), range(65, 91)
CLASSES = {"d": frozenset(DIGITS), "w": frozenset([*DIGITS, *LOWER, *UPPER, 95]), "s": frozenset([*range(9, 14), 32])}
ANY = frozenset(range(256)) - {10}
SEPARATOR = 0xFF
LANES = 4096
FEW_LANES = 48
BLOCK_BYTES = 1 << 23


class Patterns:
    """Parses patterns into a nondeterministic automaton that reads them from their end.

    Literals, classes, groups (also ``(?i:...)`` for either case of ASCII
    letters), ``|``, ``?``, ``*``, ``+`` and ``{m,n}``, over bytes.
    """

    def __init__(self, patterns: list[str]) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        self.begins = self.state()
        self.accepts: dict[int, int] = {}
        for rule, pattern in enumerate(patterns):
            self.text, self.at, self.fold = pattern, 0, False
            tree = self.either()
            if self.at < len(pattern):
                raise ValueError(f"unexpected {pattern[self.at:]!r} in {pattern!r}")
            self.accepts[self.build(tree, self.begins)] = 1 << rule

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def taken(self, token: str) -> bool:
        if found := self.text.startswith(token, self.at):
            self.at += len(token)
        return found

    def either(self) -> tuple:
        options = [self.sequence()]
        while self.taken("|"):
            options.append(self.sequence())
        return ("either", options)

    def sequence(self) -> tuple:
        parts = []
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            part = self.single()
            if counts := re.compile(r"\{(\d+)(,?)(\d*)\}|[?*+]").match(self.text, self.at):
                self.at = counts.end()
                least, comma, most = counts.groups()
                if least is None:
                    least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[counts[0]]
                else:
                    most = int(most) if most else None if comma else int(least)
                part = ("repeat", part, int(least), most)
            parts.append(part)
        return ("sequence", parts)

    def single(self) -> tuple:
        if self.taken("("):
            outer = self.fold
            self.fold = self.taken("?i:") or outer
            self.taken("?:")
            tree = self.either()
            if not self.taken(")"):
                raise ValueError(f"unclosed group in {self.text!r}")
            self.fold = outer
            return tree
        if self.taken("["):
            inverted, members, closed = self.taken("^"), set(), False
            while not (closed := self.taken("]")) and self.at < len(self.text):
                first = self.member()
                if len(first) == 1 and self.text[self.at : self.at + 1] == "-" and self.text[self.at + 1 : self.at + 2] != "]":
                    self.at += 1
                    first = range(min(first), max(self.member()) + 1)
                members |= set(first)
            if not closed:
                raise ValueError(f"unclosed class in {self.text!r}")
            members = self.folded(members)
            return ("bytes", frozenset(range(256)) - members if inverted else members)
        return ("bytes", ANY if self.taken(".") else self.folded(self.member()))

    def member(self) -> frozenset[int]:
        char = self.text[self.at]
        self.at += 1
        if char != "\\":
            return frozenset(char.encode("latin-1"))
        char = self.text[self.at]
        self.at += 1
        if char == "x":
            self.at += 2
            return frozenset([int(self.text[self.at - 2 : self.at], 16)])
        return CLASSES.get(char) or frozenset({"n": b"\n", "t": b"\t", "r": b"\r"}.get(char, char.encode("latin-1")))

    def folded(self, members: frozenset[int] | set[int]) -> frozenset[int]:
        return frozenset(members).union(*(chr(x).swapcase().encode() for x in members if self.fold and x < 128))

    def build(self, tree: tuple, start: int) -> int:
        """Adds the states that read ``tree`` backwards from ``start``; gives the last one."""
        kind, content = tree[:2]
        if kind == "bytes":
            end = self.state()
            self.steps[start].append((content, end))
            return end
        if kind == "sequence":
            for part in reversed(content):
                start = self.build(part, start)
            return start
        if kind == "either":
            end = self.state()
            for option in content:
                entry = self.state()
                self.free[start].append(entry)
                self.free[self.build(option, entry)].append(end)
            return end
        _, part, least, most = tree
        for _ in range(least):
            start = self.build(part, start)
        if most is None:
            loop, end = self.state(), self.state()
            self.free[start].append(loop)
            self.free[self.build(part, loop)].append(loop)
            self.free[loop].append(end)
            return end
        end = self.state()
        self.free[start].append(end)
        for _ in range(most - least):
            start = self.build(part, start)
            self.free[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        found, waiting = set(states), list(states)
        while waiting:
            for other in self.free[waiting.pop()]:
                if other not in found:
                    found.add(other)
                    waiting.append(other)
        return frozenset(found)


@dataclass
class Automaton:
    """``moves[state * classes + class_of[byte]]`` is the next state, times ``classes``.

    States are numbered so that those from ``first_accepting`` on report
    matches: ``accepts`` has a bit for each pattern.
    """

    class_of: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray
    start: int
    classes: int
    first_accepting: int
    resets: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        table = self.moves.reshape(-1, self.classes)
        self.resets = (table == self.start).all(axis=0)[self.class_of]


def minimised(moves: np.ndarray, accepts: np.ndarray) -> np.ndarray:
    """The group of each state: states in one group accept alike after any input."""
    groups = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([groups, groups[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == groups.max():
            return groups
        groups = finer


def compile_patterns(patterns: list[str]) -> Automaton:
    """Subset construction over classes of bytes that no pattern tells apart."""
    parts = Patterns(patterns)
    sets = sorted({members for steps in parts.steps for members, _ in steps}, key=sorted)
    alike: dict[tuple[bool, ...], int] = {}
    class_of = np.array([alike.setdefault(tuple(byte in members for members in sets), len(alike)) for byte in range(256)], np.uint8)
    samples = [int(np.flatnonzero(class_of == each)[0]) for each in range(len(alike))]
    first = parts.closure({parts.begins})
    numbers, waiting, moves = {first: 0}, [first], []
    while len(moves) < len(waiting):
        steps = [step for state in waiting[len(moves)] for step in parts.steps[state]]
        row = []
        for byte in samples:
            target = parts.closure({parts.begins} | {end for members, end in steps if byte in members})
            if target not in numbers:
                numbers[target] = len(numbers)
                waiting.append(target)
            row.append(numbers[target])
        moves.append(row)
    accepts = np.array([sum(parts.accepts.get(state, 0) for state in states) for states in waiting])
    table = np.array(moves)
    groups = minimised(table, accepts)
    _, chosen = np.unique(groups, return_index=True)
    order = np.argsort(accepts[chosen] > 0, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    table, accepts = rank[groups[table[chosen[order]]]], accepts[chosen[order]]
    classes = len(samples)
    return Automaton(
        class_of, (table * classes).astype(np.int32).ravel(), accepts, int(rank[groups[0]]) * classes, classes,
        int((accepts == 0).sum()) * classes,
    )


def match_starts(automaton: Automaton, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of ``data`` at which matches begin, ascending, and the patterns that match there.

    The bytes are cut into lanes at bytes after which every state is the
    start state; all lanes take a step at once. Lanes that go on much longer
    than the others, in text without such a byte, are finished one by one.
    """
    codes, moves, least = automaton.class_of[data], automaton.moves, automaton.first_accepting
    cuts = np.flatnonzero(automaton.resets[data])
    targets = np.linspace(0, len(data), LANES, endpoint=False, dtype=np.int64)[1:]
    cuts = np.unique(cuts[np.minimum(np.searchsorted(cuts, targets), len(cuts) - 1)]) if len(cuts) else cuts
    lows, highs = np.append(0, cuts), np.append(cuts, len(data))
    order = np.argsort(lows - highs, kind="stable")
    lows, at = lows[order], highs[order]
    lengths = at - lows
    states = np.full(len(at), automaton.start, np.int64)
    positions, found = [], []
    step, lanes = 0, int((lengths > 0).sum())
    while lanes > FEW_LANES or lanes and step < 256:
        at, states = at[:lanes] - 1, moves[states[:lanes] + codes[at[:lanes] - 1]]
        hits = states >= least
        if hits.any():
            positions.append(at[hits])
            found.append(states[hits])
        step += 1
        lanes = int(np.searchsorted(-lengths, -step))
    for lane in range(lanes):
        state, position, table = int(states[lane]), int(at[lane]), moves
        for code in codes[lows[lane] : position][::-1].tolist():
            position -= 1
            state = int(table[state + code])
            if state >= least:
                positions.append(np.array([position]))
                found.append(np.array([state]))
    if not positions:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.concatenate(positions)
    order = np.argsort(places)
    return places[order], automaton.accepts[np.concatenate(found)[order] // automaton.classes]
