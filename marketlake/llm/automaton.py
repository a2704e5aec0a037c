"""Regular expressions compiled to one deterministic automaton over bytes.

The expressions may use literals, classes, groups, alternation and the repeats ``? * + {n,}``, all
of single-byte characters.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

_PIECE = re.compile(r"\\x([0-9A-Fa-f]{2})|\\(.)|(\[[^\]]+\])|(.)", re.S)
_REPEAT = re.compile(r"([?*+])|\{(\d+),\}")


def parse(pattern: str) -> tuple:
    """The expression as nested ``("set", bytes)``, ``("seq", ...)``, ``("or", ...)`` and ``("loop", x)``."""
    at = 0

    def either() -> tuple:
        nonlocal at
        options = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            options.append(sequence())
        return options[0] if len(options) == 1 else ("or", *options)

    def sequence() -> tuple:
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            if pattern[at] == "(":
                at += 1
                item = either()
                at += 1
            else:
                m = _PIECE.match(pattern, at)
                at = m.end()
                one = re.compile((m[3] or re.escape(chr(int(m[1], 16)) if m[1] else m[2] or m[4])).encode())
                item = ("set", frozenset(b for b in range(256) if one.fullmatch(bytes([b]))))
            if m := _REPEAT.match(pattern, at):
                at = m.end()
                least = int(m[2]) if m[2] else int(m[1] == "+")
                item = ("or", item, ("seq",)) if m[1] == "?" else ("seq", *[item] * least, ("loop", item))
            parts.append(item)
        return ("seq", *parts)

    return either()


def mirrored(tree: tuple) -> tuple:
    """The expression that matches the same strings read backwards."""
    if tree[0] == "set":
        return tree
    parts = [mirrored(x) for x in tree[1:]]
    return (tree[0], *(reversed(parts) if tree[0] == "seq" else parts))


def shortest(tree: tuple) -> tuple:
    """The expression without a repeat at its end: it matches as soon as the whole one does."""
    while tree[0] == "seq" and len(tree) > 1 and tree[-1][0] in ("seq", "loop"):
        last = tree[-1]
        tree = tree[:-1] + (shortest(last)[1:] if last[0] == "seq" else ())
    return tree


class Automaton:
    """Transition rows over byte classes for several expressions at once.

    Built by subset construction from the expressions' position graph, then minimised by splitting
    states until equal ones behave alike. ``anywhere`` lets a match begin at every byte. State
    ``s`` of the flat ``table`` is its row's offset; ``accepts[s]`` are the expressions that match up to
    here, and states from ``first_accepting`` on have some. Offset ``dead`` (or -1) leads nowhere.
    """

    def __init__(self, trees: Iterable[tuple], anywhere: bool):
        moves: dict[int, list[tuple[frozenset, int]]] = defaultdict(list)
        jumps: dict[int, list[int]] = defaultdict(list)
        states = 0

        def new() -> int:
            nonlocal states
            states += 1
            return states

        def build(tree: tuple, start: int) -> int:
            kind, *parts = tree
            end = new()
            if kind == "set":
                moves[start].append((parts[0], end))
            elif kind == "seq":
                for part in parts:
                    start = build(part, start)
                jumps[start].append(end)
            elif kind == "or":
                for part in parts:
                    jumps[build(part, start)].append(end)
            else:
                jumps[start].append(end)
                jumps[build(parts[0], end)].append(end)
            return end

        starts, ends = [], {}
        for number, tree in enumerate(trees):
            starts.append(new())
            ends[build(tree, starts[-1])] = number

        def closure(found: Iterable[int]) -> frozenset:
            found, todo = set(found), list(found)
            while todo:
                for other in jumps[todo.pop()]:
                    if other not in found:
                        found.add(other)
                        todo.append(other)
            return frozenset(found)

        sets = {s for options in moves.values() for s, _ in options}
        kinds: dict[tuple, int] = {}
        classes = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
        samples = {c: b for b, c in enumerate(classes)}
        self.classes, width = bytes(classes), len(kinds)

        first = closure(starts)
        numbers, rows, todo = {first: 0}, [], [first]
        for state in todo:
            options = [m for s in state for m in moves[s]]
            row = []
            for c in range(width):
                reached = {to for chars, to in options if samples[c] in chars}
                reached = closure(reached | set(starts) if anywhere else reached)
                if reached not in numbers:
                    numbers[reached] = len(numbers)
                    todo.append(reached)
                row.append(numbers[reached])
            rows.append(row)
        accepts = [tuple(sorted(ends[s] for s in state if s in ends)) for state in todo]
        self._minimise(rows, accepts, width, numbers.get(frozenset()))

    def _minimise(self, rows: list[list[int]], accepts: list[tuple], width: int, dead: int | None) -> None:
        block = [sorted(set(accepts)).index(a) for a in accepts]
        while True:
            seen: dict[tuple, int] = {}
            split = [seen.setdefault((block[s], *(block[t] for t in row)), len(seen)) for s, row in enumerate(rows)]
            if len(seen) == len(set(block)):
                break
            block = split
        shown = {}
        for s, b in enumerate(block):
            shown.setdefault(b, s)
        order = sorted(shown, key=lambda b: (bool(accepts[shown[b]]), b != block[0]))
        offset = {b: n * width for n, b in enumerate(order)}
        self.width = width
        self.table = [offset[block[t]] for b in order for t in rows[shown[b]]]
        self.accepts = {offset[b]: accepts[shown[b]] for b in order}
        self.start = offset[block[0]]
        self.first_accepting = min((s for s, a in self.accepts.items() if a), default=len(self.table))
        self.dead = offset[block[dead]] if dead is not None else -1

    def longest(self, data: bytes) -> int:
        """Length of the longest match that begins at the first of ``data`` (byte classes), or -1."""
        table, first, dead, state = self.table, self.first_accepting, self.dead, self.start
        best = 0 if state >= first else -1
        for n, c in enumerate(data, 1):
            state = table[state + c]
            if state >= first:
                best = n
            elif state == dead:
                break
        return best


