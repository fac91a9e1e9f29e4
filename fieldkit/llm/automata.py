"""Probabilistic automata inferred from example strings by merging prefix-tree states.

The examples form a prefix tree whose edges count how many strings pass. Starting
at the root, two states merge when neither their ending rates nor their outgoing
rates differ by more than a Hoeffding bound allows, here and in all states below.
Few, general states remain, and a string's likelihood is the product of the rates
along its path.
"""

from __future__ import annotations

import math
from collections import deque

UNSEEN = 1e-6


class Automaton:
    """``alpha`` is the significance of the state comparison: smaller merges more."""

    def __init__(self, strings: list[str], alpha: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.passed, self.ended, self.next, self.edge = [0], [0], [{}], [{}]
        for s in strings:
            at = 0
            self.passed[0] += 1
            for c in s:
                to = self.next[at].get(c)
                if to is None:
                    to = self.next[at][c] = len(self.passed)
                    self.passed.append(0)
                    self.ended.append(0)
                    self.next.append({})
                    self.edge.append({})
                self.edge[at][c] = self.edge[at].get(c, 0) + 1
                self.passed[to] += 1
                at = to
            self.ended[at] += 1
        self._infer()

    def _differ(self, f: int, n: int, g: int, m: int) -> bool:
        return abs(f / n - g / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.passed[a], self.passed[b]
            if self._differ(self.ended[a], n, self.ended[b], m):
                return False
            for c in self.edge[a].keys() | self.edge[b].keys():
                if self._differ(self.edge[a].get(c, 0), n, self.edge[b].get(c, 0), m):
                    return False
                if c in self.next[a] and c in self.next[b]:
                    todo.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of the subtree ``tree`` to the states reached from ``into``."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for c, to in self.next[b].items():
                self.edge[a][c] = self.edge[a].get(c, 0) + self.edge[b][c]
                if c in self.next[a]:
                    todo.append((self.next[a][c], to))
                else:
                    self.next[a][c] = to

    def _infer(self) -> None:
        settled, waiting = [0], deque((0, c) for c in sorted(self.next[0]))
        while waiting:
            parent, c = waiting.popleft()
            state = self.next[parent][c]
            if state in settled:
                continue
            same = next((s for s in settled if self._compatible(s, state)), None)
            if same is None:
                settled.append(state)
                waiting.extend((state, x) for x in sorted(self.next[state]))
                continue
            self.next[parent][c] = same
            self._fold(same, state)
            # Folding may have hung new subtrees below settled states.
            known = set(waiting)
            waiting.extend((s, x) for s in settled for x in sorted(self.next[s])
                           if self.next[s][x] not in settled and (s, x) not in known)
        self.settled = settled

    def log_likelihood(self, string: str) -> float:
        at, total = 0, 0.0
        for i, c in enumerate(string):
            to = self.next[at].get(c)
            if to is None:
                return total + (len(string) - i + 1) * math.log(UNSEEN)
            total += math.log(self.edge[at][c] / self.passed[at])
            at = to
        return total + math.log(max(self.ended[at] / max(self.passed[at], 1), UNSEEN))
