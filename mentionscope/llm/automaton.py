"""Byte automata: patterns compiled to one minimal deterministic transition array.

Patterns know literals, ``\\xHH`` and escaped characters, classes, groups, ``|``, ``? * +``
and ``{n}``. The work is done once, when a scan is planned; scans only follow the array.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Automaton:
    """moves[state, byte] is the next state; accepts[state] says which patterns end there (bit i: pattern i).

    State 0 is the start, and `dead` (if any) the state that no match leaves."""

    moves: np.ndarray
    accepts: np.ndarray
    dead: int

    def rows(self) -> list[list]:
        """The array as lists that hold the next list for every byte, with the state's number at 256."""
        rows: list[list] = [[] for _ in self.moves]
        for number, (row, moves) in enumerate(zip(rows, self.moves.tolist(), strict=True)):
            row.extend(rows[x] for x in moves)
            row.append(number)
        return rows


class _Graph:
    """A nondeterministic automaton: edges over byte sets, and empty ones."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.edges: list[list[tuple[frozenset[int], int]]] = []

    def node(self) -> int:
        self.empty.append([])
        self.edges.append([])
        return len(self.empty) - 1

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        found, todo = set(), list(nodes)
        while todo:
            node = todo.pop()
            if node not in found:
                found.add(node)
                todo.extend(self.empty[node])
        return frozenset(found)


class _Pattern:
    """Adds one pattern to a graph, from the node `begin` to the node that `build` returns."""

    def __init__(self, pattern: str, graph: _Graph, any_case: bool) -> None:
        self.text, self.at, self.graph, self.any_case = pattern, 0, graph, any_case

    def build(self, begin: int) -> int:
        end = self.choice(begin)
        if self.at < len(self.text):
            raise ValueError(f"unexpected {self.text[self.at]!r} at {self.at} in {self.text!r}")
        return end

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self, begin: int) -> int:
        end = self.graph.node()
        while True:
            self.graph.empty[self.sequence(begin)].append(end)
            if self.peek() != "|":
                return end
            self.take()

    def sequence(self, node: int) -> int:
        while self.peek() not in ("", "|", ")"):
            item, entry = self.at, self.graph.node()
            self.graph.empty[node].append(entry)
            node = self.item(entry)
            mark = self.peek()
            if mark == "{":
                self.take()
                after = self.text.index("}", self.at)
                times = int(self.text[self.at : after])
                for _ in range(times - 1):
                    self.at = item
                    node = self.item(node)
                self.at = after + 1
            elif mark and mark in "?*+":
                self.take()
                end = self.graph.node()
                self.graph.empty[node].append(end)
                if mark != "+":
                    self.graph.empty[entry].append(end)
                if mark != "?":
                    self.graph.empty[end].append(entry)
                node = end
        return node

    def item(self, begin: int) -> int:
        mark = self.take()
        if mark == "(":
            end = self.choice(begin)
            self.take()
            return end
        chosen = self.members() if mark == "[" else {self.character(mark)}
        if self.any_case:
            chosen |= {ord(chr(b).swapcase()) for b in chosen if chr(b).isascii() and chr(b).isalpha()}
        end = self.graph.node()
        self.graph.edges[begin].append((frozenset(chosen), end))
        return end

    def character(self, mark: str) -> int:
        if mark != "\\":
            return ord(mark)
        mark = self.take()
        if mark != "x":
            return ord(mark)
        self.at += 2
        return int(self.text[self.at - 2 : self.at], 16)

    def members(self) -> set[int]:
        found: set[int] = set()
        while (mark := self.take()) != "]":
            first = last = self.character(mark)
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                last = self.character(self.take())
            found.update(range(first, last + 1))
        return found


def compile_patterns(patterns: list[str], any_case: list[bool], anywhere: bool = False) -> Automaton:
    """One automaton for all patterns. anywhere: a match may begin at any byte, and a state that accepts is kept."""
    graph = _Graph()
    start = graph.node()
    ends = {}
    for number, (pattern, fold) in enumerate(zip(patterns, any_case, strict=True)):
        begin = graph.node()
        graph.empty[start].append(begin)
        ends[_Pattern(pattern, graph, fold).build(begin)] = 1 << number

    # Bytes that all edges treat alike share a column.
    sets = sorted({chosen for edges in graph.edges for chosen, _ in edges}, key=sorted)
    kinds = np.unique(np.array([[b in s for s in sets] for b in range(256)]), axis=0, return_index=True,
                      return_inverse=True)
    samples, column = kinds[1].tolist(), kinds[2].reshape(-1)

    first = graph.closure([start])
    known, moves, accepts = {first: 0}, [], []
    todo = [first]
    for nodes in todo:
        accepted = 0
        for node in nodes:
            accepted |= ends.get(node, 0)
        accepts.append(accepted)
        row = []
        for byte in samples:
            after = {to for node in nodes for chosen, to in graph.edges[node] if byte in chosen}
            target = nodes if anywhere and accepted else graph.closure(after | {start} if anywhere else after)
            if target not in known:
                known[target] = len(known)
                todo.append(target)
            row.append(known[target])
        moves.append(row)
    return _minimal(np.array(moves), np.array(accepts), column)


def _minimal(moves: np.ndarray, accepts: np.ndarray, column: np.ndarray) -> Automaton:
    """Join states that no continuation tells apart."""
    _, group = np.unique(accepts, return_inverse=True)
    count = 0
    while group.max() + 1 > count:
        count = group.max() + 1
        _, sample, group = np.unique(np.column_stack((group, group[moves])), axis=0, return_index=True,
                                     return_inverse=True)
        group = group.reshape(-1)
    order = np.argsort(np.arange(len(sample)) != group[0], kind="stable")  # the start first
    number = np.argsort(order)
    small = number[group[moves[sample[order]]]]
    accepts = accepts[sample[order]]
    dead = np.flatnonzero((small == np.arange(len(small))[:, None]).all(axis=1) & (accepts == 0))
    return Automaton(small[:, column], accepts, int(dead[0]) if len(dead) else -1)
