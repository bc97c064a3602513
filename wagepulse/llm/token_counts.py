"""Token counts by greedy longest match, in time linear in the text.

The automaton is a trie of the vocabulary. Where a node has no way on for the
next character, its failure link leads to the node for what remains after the
longest pieces are cut off its front, and a stored number says how many pieces
that cuts. So a word's count comes from one pass over its characters, and no
piece is ever built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
WORDS_KEPT = 300_000


class MatchCounter(dict):
    """Maps a word, as UTF-8 bytes, to its number of pieces; words are kept up to a bound.

    Pieces that start a word begin with the mark, all others continue one. A
    character that no piece matches counts once for each of its bytes.
    """

    def __init__(self, vocabulary: Iterable[str]):
        super().__init__()
        self.ways: list[dict[str, int]] = [{}]
        ends = set()
        for piece in vocabulary:
            node = 0
            for character in piece:
                if character not in self.ways[node]:
                    self.ways[node][character] = len(self.ways)
                    self.ways.append({})
                node = self.ways[node][character]
            ends.add(node)
        self.back = [0] * len(self.ways)
        self.cut = [0] * len(self.ways)
        todo = deque()
        for character, node in self.ways[0].items():
            self.cut[node] = 1 if node in ends else len(character.encode())
            todo.append(node)
        while todo:
            parent = todo.popleft()
            for character, node in self.ways[parent].items():
                todo.append(node)
                if node in ends:
                    self.cut[node] = 1
                else:
                    self.back[node], count = self._step(self.back[parent], character)
                    self.cut[node] = self.cut[parent] + count

    def _step(self, node: int, character: str) -> tuple[int, int]:
        """The node after one more character, and the pieces cut on the way."""
        count = 0
        while character not in self.ways[node]:
            if not node:
                return 0, count + len(character.encode())
            count += self.cut[node]
            node = self.back[node]
        return self.ways[node][character], count

    def count(self, marked: str) -> int:
        """Number of pieces of a word that starts with the mark."""
        node = total = 0
        for character in marked:
            node, count = self._step(node, character)
            total += count
        while node:
            total += self.cut[node]
            node = self.back[node]
        return total

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = total = self.count(MARK + word.decode())
        return total

    def __reduce__(self):
        return _restore, (self.ways, self.back, self.cut)


def _restore(ways: list, back: list, cut: list) -> MatchCounter:
    counter = MatchCounter([])
    counter.ways, counter.back, counter.cut = ways, back, cut
    return counter


def token_count(text: Column, vocabulary: Iterable[str]) -> Column:
    """Number of longest-match pieces of all words of a text column; 0 for null and for texts without words."""
    counter = MatchCounter(vocabulary)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([sum(map(counter.__getitem__, (text.as_py() or "").encode().split())) for text in texts], pa.int64())

    return count(text)
