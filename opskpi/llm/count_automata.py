"""Weighted acyclic automata over words: sets of phrases with counts, in little space.

A phrase's count is the sum of the weights on its path. Equal endings are kept once: each state is
reduced by its least weight, which moves to the arc before it, and states that are then the same are one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

Words = tuple[str, ...]
State = tuple[int | None, tuple[tuple[str, int, int], ...]]  # weight of a phrase that ends here; arcs (word, weight, state)
Automaton = list[State]  # the last state is the first of every path


def build(counted: Iterable[tuple[Words, int]]) -> Automaton:
    """The smallest automaton of phrases that come in order, one state of memory for each that differs."""
    states: Automaton = []
    numbers: dict[State, int] = {}
    path: list[list] = [[None, []]]  # states that may still get arcs
    before: Words = ()

    def close(length: int) -> None:
        while len(path) > length:
            final, arcs = path.pop()
            least = min([weight for _, weight, _ in arcs] + ([] if final is None else [final]))
            state = (None if final is None else final - least, tuple((word, weight - least, to) for word, weight, to in arcs))
            if state not in numbers:
                numbers[state] = len(states)
                states.append(state)
            path[-1][1].append((before[len(path) - 1], least, numbers[state]))

    for words, count in counted:
        same = len(commonprefix([before, words]))
        close(same + 1)
        path += [[None, []] for _ in words[same:]]
        path[-1][0] = count
        before = words
    close(1)
    return [*states, (path[0][0], tuple(path[0][1]))]


def entries(automaton: Automaton) -> Iterator[tuple[Words, int]]:
    """All phrases and counts, in order."""
    def walk(state: int, words: Words, weight: int) -> Iterator[tuple[Words, int]]:
        final, arcs = automaton[state]
        if final is not None:
            yield words, weight + final
        for word, more, to in arcs:
            yield from walk(to, (*words, word), weight + more)

    return walk(len(automaton) - 1, (), 0)


def union(automata: Iterable[Automaton], least: int = 1) -> Automaton:
    """One automaton with the summed counts of all, without phrases that count less than `least`."""
    merged = groupby(heapq.merge(*map(entries, automata)), key=itemgetter(0))
    summed = ((words, sum(count for _, count in same)) for words, same in merged)
    return build((words, count) for words, count in summed if count >= least)


def compose(wanted: Automaton, counts: Automaton) -> Iterator[tuple[Words, int]]:
    """Phrases of `wanted` that `counts` has, with its counts: both are walked together, common starts once."""
    def walk(a: int, b: int, words: Words, weight: int) -> Iterator[tuple[Words, int]]:
        final, arcs = counts[b]
        if wanted[a][0] is not None and final is not None:
            yield words, weight + final
        following = {word: (more, to) for word, more, to in arcs}
        for word, _, to in wanted[a][1]:
            if word in following:
                more, at = following[word]
                yield from walk(to, at, (*words, word), weight + more)

    return walk(len(wanted) - 1, len(counts) - 1, (), 0)
