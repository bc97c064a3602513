"""Encoding texts into the pieces of a SentencePiece model, and decoding them.

Words carry a mark for the space before them, and no piece crosses into the
next word, so each distinct word is encoded once. New words are taken in sorted
order, which walks their trie depth-first: the forward scores of the characters
that a word shares with the one before it are kept.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass, field
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"
PART_CHARACTERS = 1 << 20  # of texts that are split into words at once
CACHE_BYTES = 64 << 20  # of encoded words that are kept for later texts
ENTRY_BYTES = 200  # that a cached word takes besides its characters and IDs
PAIRS_KEPT = 250_000
SPELLED = -1e6  # score of a character that only bytes can spell
_WORD = re.compile(f"{MARK}({MARK}*[^{MARK}]*)")


@dataclass
class PieceModel:
    """The pieces of a model with their scores, and the IDs that stand for single bytes.

    ``merges`` tells models that merge the best neighbouring pair again and
    again from those that maximise the sum of scores.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    bytes: list[int]
    merges: bool
    _words: dict[str, bytes] = field(default_factory=dict, repr=False)
    _known: dict[str, bytes] = field(default_factory=dict, repr=False)
    _pairs: dict[tuple[str, str], bool] = field(default_factory=dict, repr=False)
    _edges: dict[str, tuple[list, list] | None] = field(default_factory=dict, repr=False)
    _cached: int = field(default=0, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_words": {}, "_known": {}, "_pairs": {}, "_edges": {}, "_cached": 0}

    @cached_property
    def beginnings(self) -> dict[str, list[tuple[str, float]] | None]:
        """Every beginning of a piece, for the pieces that it ends with; these are listed on first use."""
        return {piece[:at]: None for piece in self.scores for at in range(1, len(piece) + 1)} | {"": []}

    def _pieces_at_end(self, beginning: str) -> list[tuple[str, float]]:
        """The pieces that a beginning ends with, the longest first, and last a character that only bytes can spell."""
        endings = [beginning[at:] for at in range(len(beginning))]
        found = self.beginnings[beginning] = [(e, self.scores[e]) for e in endings if e in self.scores]
        if beginning and endings[-1] not in self.scores:
            found.append((endings[-1], SPELLED))
        return found

    @cached_property
    def neighbours(self) -> set[str]:
        """Every two characters that stand side by side in a piece; no piece crosses any other border."""
        return {piece[at : at + 2] for piece in self.scores for at in range(len(piece) - 1)}

    @cached_property
    def table(self) -> pa.Array:
        """The bytes that each ID stands for."""
        table = [b""] * (max(*self.ids.values(), *self.bytes) + 1)
        for piece, number in self.ids.items():
            table[number] = piece.replace(MARK, " ").encode()
        for value, number in enumerate(self.bytes):
            table[number] = bytes([value])
        return pa.array(table, pa.large_binary())

    def merge(self, text: str, steps: list[tuple[float, str, str]] | None = None) -> list[str]:
        """Merge the best-scored neighbours, the leftmost of equals, until no pair forms a piece.

        ``steps`` collects each merge's score and the first and last part after it.
        """
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        last = len(parts) - 1
        scores = self.scores
        pairs = [(-scores[a + b], at, a, b) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
        heapify(pairs)
        while pairs:
            score, at, a, b = heappop(pairs)
            other = after[at]
            if parts[at] != a or other > last or parts[other] != b:
                continue  # one of the two has been merged since
            whole = parts[at] = a + b
            parts[other] = None
            after[at] = after[other]
            if other == last:
                last = at
            else:
                before[after[at]] = at
                if whole + parts[after[at]] in scores:
                    heappush(pairs, (-scores[whole + parts[after[at]]], at, whole, parts[after[at]]))
            if at and parts[before[at]] + whole in scores:
                heappush(pairs, (-scores[parts[before[at]] + whole], before[at], parts[before[at]], whole))
            if steps is not None:
                steps.append((-score, parts[0], parts[last]))
        return [part for part in parts if part is not None]

    def _edge_parts(self, piece: str) -> tuple[list, list] | None:
        """The parts that stand first, and those that stand last, while a piece is merged; None if it never forms.

        Each part comes with the least score among the merges that lead to the next one.
        """
        if piece not in self._edges:
            if len(self._edges) >= PAIRS_KEPT:
                self._edges.clear()
            steps: list[tuple[float, str, str]] = []
            whole = len(self.merge(piece, steps)) == 1
            sides: tuple[list, list] = ([], [])
            for side, part, at in ((sides[0], piece[0], 1), (sides[1], piece[-1], 2)):
                least = np.inf
                for step in steps:
                    least = min(least, step[0])
                    if step[at] != part:
                        side.append((part, least))
                        part, least = step[at], np.inf
                side.append((part, -np.inf))
            self._edges[piece] = sides if whole else None
        return self._edges[piece]

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging leaves two pieces as they are: no merge across their border ever comes first."""
        left, right = self._edge_parts(before), self._edge_parts(piece)
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            (last, left_next), (first, right_next) = left[1][i], right[0][j]
            across = self.scores.get(last + first)
            if across is not None and across > left_next and across >= right_next:
                return False
            if i + 1 == len(left[1]) and j + 1 == len(right[0]):
                return True
            if left_next >= right_next:
                i += 1
            else:
                j += 1

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether merging would leave the two pieces side by side; nothing stands before a word's first piece."""
        if len(self._pairs) >= PAIRS_KEPT:
            self._pairs.clear()
        known = self._stay_apart(before, piece) if before else self._edge_parts(piece) is not None
        self._pairs[before, piece] = known
        return known

    def _advance(self, character: str, forward: list[tuple[float, str, str]]) -> None:
        """Add the best path to one more character: its score, its last piece, and the longest beginning that ends here."""
        beginnings, pairs = self.beginnings, self._pairs
        longest = forward[-1][2] + character
        while longest not in beginnings:
            longest = longest[1:]
        best = (-np.inf, character)
        for piece, score in beginnings[longest] or self._pieces_at_end(longest) or [(character, SPELLED)]:
            before, last, _ = forward[-len(piece)]
            if not self.merges:
                best = max(best, (before + score, piece))
            elif pairs.get((last, piece)) or ((last, piece) not in pairs and self._may_follow(last, piece)):
                # Merging can leave one path only; all others score nothing.
                best = (0.0, piece)
                break
        forward.append((*best, longest))

    def _numbers(self, pieces: list[str]) -> bytes:
        numbers: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                numbers.append(self.ids[piece])
            else:
                numbers += [self.bytes[value] for value in piece.encode()]
        return array("i", numbers).tobytes()

    def _segments(self, word: str) -> list[str]:
        """Cut a word where no piece can cross."""
        neighbours = self.neighbours
        cuts = [at for at in range(1, len(word)) if word[at - 1 : at + 1] not in neighbours]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def _learn(self, words: set[str]) -> None:
        """Encode new words, given without the mark that opens each, sharing the scores of common beginnings."""
        parts: dict[str, list[str]] = {}
        for word in words:
            if self.merges and word.startswith(MARK):
                # Runs of marks have pieces of equal score, whose merges depend on all that follows.
                self._words[word] = self._numbers(self.merge(MARK + word))
            else:
                parts[word] = self._segments(MARK + word)
        known = self._known
        forward = [(0.0, "", "")]
        previous = ""
        for segment in sorted({segment for segments in parts.values() for segment in segments}.difference(known)):
            shared = 0
            for one, other in zip(previous, segment):
                if one != other:
                    break
                shared += 1
            del forward[shared + 1 :]
            for character in segment[shared:]:
                self._advance(character, forward)
            pieces, end = [], len(segment)
            while end:
                pieces.append(forward[end][1])
                end -= len(pieces[-1])
            known[segment] = self._numbers(pieces[::-1])
            previous = segment
        for word, segments in parts.items():
            self._words[word] = b"".join([known[segment] for segment in segments])
        self._cached += sum(2 * (len(word) + len(self._words[word]) + ENTRY_BYTES) for word in words)

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Piece IDs of each text; null stays null."""
        lists: list[bytes] = []
        part = np.cumsum([len(text or "") for text in texts]) // PART_CHARACTERS
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]):
            split = [marked_words(text or "") for text in texts[start:end]]
            if self._cached > CACHE_BYTES:
                self._words.clear()
                self._known.clear()
                self._cached = 0
            self._learn(set().union(*split).difference(self._words))
            lists += [b"".join(map(self._words.__getitem__, words)) for words in split]
        offsets = np.cumsum([0, *(len(numbers) // 4 for numbers in lists)]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(lists), dtype=np.int32))
        missing = pa.array([text is None for text in texts], pa.bool_())
        return pa.ListArray.from_arrays(pa.array(offsets), values, mask=missing)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The texts of lists of piece IDs, without the space that encoding puts first; null stays null."""
        parts = self.table.take(lists.flatten())
        ends = np.cumsum([0, *pc.fill_null(lists.value_lengths(), 0).to_pylist()])
        _, offsets, data = parts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[parts.offset :][ends] if len(parts) else ends
        texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds.tobytes()), data or pa.py_buffer(b"")])
        try:
            texts = texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # IDs of single bytes that form no character
            texts = pa.array([text.decode(errors="replace") for text in texts.to_pylist()], pa.large_string())
        return pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), pc.utf8_slice_codeunits(texts, 1).cast(pa.string()))


def marked_words(text: str) -> list[str]:
    """The words of a text, each without the mark that opens it."""
    if not text:
        return []
    if "  " in text or text[0] == " " or MARK in text:
        return _WORD.findall(MARK + text.replace(" ", MARK))
    return text.split(" ")


def load_pieces(path: str | None = None) -> PieceModel:
    """Read a SentencePiece model file; by default the 32,000-piece model in the folder TOKENIZER_DIR names."""
    from sentencepiece import sentencepiece_model_pb2 as formats

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = formats.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("only models that leave texts as they are, but for a first space, are supported")
    kinds = formats.ModelProto.SentencePiece
    plain = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
    return PieceModel(
        plain,
        {piece: model.pieces[i].score for piece, i in plain.items()},
        [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE],
        model.trainer_spec.model_type == formats.TrainerSpec.BPE,
    )


def encode_pieces(text: Column, model: PieceModel) -> Column:
    """Piece IDs of a text column, as the model's own library gives them; an empty text has none, null stays null."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return model.encode(texts.to_pylist())

    return encode(text)


def decode_pieces(pieces: Column, model: PieceModel) -> Column:
    """The texts that arrays of piece IDs stand for; null stays null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return model.decode(lists)

    return decode(pieces)


def encode_and_decode(text: Column, model: PieceModel) -> Column:
    """A struct of ``piece_ids`` and ``decoded``, the text that these stand for; each text is encoded once."""

    @F.arrow_udf("piece_ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        pieces = model.encode(texts.to_pylist())
        return pa.StructArray.from_arrays([pieces, model.decode(pieces)], ["piece_ids", "decoded"])

    return both(text)


def add_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` for ``text``; columns of these names are replaced."""
    encoded = docs.withColumn("piece_ids", encode_pieces(F.col("text"), model))
    return encoded.withColumn("n_pieces", F.coalesce(F.size("piece_ids"), F.lit(0)))
