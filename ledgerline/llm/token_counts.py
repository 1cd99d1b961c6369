"""Token counts of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton enumerates the vocabulary pieces that end at each
character; dynamic programming carries the best score and its number of pieces.
No piece holds a space after another character, so a text falls apart into units (a
run of spaces with the word after it) that are counted alone; new ones thousands
side by side, and a task remembers their counts.

Ties follow the unigram tokenizer: of equally good paths to a position, the one whose
last piece starts first wins.  Scores are added exactly; a character outside the
vocabulary costs more than any piece and counts one piece per UTF-8 byte.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.texts import TextSlice, slices
from ledgerline.llm.tokens import vocabulary_path
from ledgerline.sources.tables import read_table

SPACE_MARK = "\u2581"
UNKNOWN_PENALTY = 10.0
#: Units are counted side by side, this many at a time.
UNITS_AT_ONCE = 16_384
#: Longer units (text without spaces) are counted one by one.
LONG_UNIT_BYTES = 256
#: Counts of distinct units that a task remembers before it starts afresh.
REMEMBERED_UNITS = 1_000_000


class UnigramCounter:
    """Counts the pieces of the best segmentation of each text."""

    def __init__(self, pieces: dict[str, float]) -> None:
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            raise ValueError("a piece holds a space after another character")
        self.pieces = {piece.replace(SPACE_MARK, " "): score for piece, score in pieces.items()}
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        used = set("".join(self.pieces)) | {" "}
        #: ASCII characters in no piece: each is one unknown piece and splits units.
        self.breaks = np.array([b < 128 and chr(b) not in used for b in range(256)])
        self.known: dict[int, int] = {}
        self._build_steps()

    def _build_steps(self) -> None:
        """The automaton over bytes as arrays: the next state for each state and byte
        class, and the pieces that end in a state, longest first."""
        spelled = {piece.encode(): score for piece, score in self.pieces.items()}
        self.classes = np.zeros(256, np.int64)
        letters = sorted(set(b"".join(spelled)))
        self.classes[letters] = np.arange(1, len(letters) + 1)
        children: list[dict[int, int]] = [{}]
        ending: list[list[tuple[int, float]]] = [[]]
        for piece, score in spelled.items():
            state = 0
            for letter in self.classes[list(piece)].tolist():
                if letter not in children[state]:
                    children[state][letter] = len(children)
                    children.append({})
                    ending.append([])
                state = children[state][letter]
            ending[state] = [(len(piece), score)]
        self.steps = np.zeros((len(children), len(letters) + 1), np.int32)
        shorter = [0] * len(children)
        queue = [0]
        for state in queue:
            if state:
                self.steps[state] = self.steps[shorter[state]]
                ending[state] = ending[state] + ending[shorter[state]]
            for letter, child in children[state].items():
                shorter[child] = int(self.steps[state, letter]) if state else 0
                self.steps[state, letter] = child
                queue.append(child)
        depth = max(map(len, ending))
        self.lengths = np.zeros((depth, len(children)), np.int64)
        self.scores = np.zeros((depth, len(children)))
        for state, found in enumerate(ending):
            for k, (length, score) in enumerate(found):
                self.lengths[k, state], self.scores[k, state] = length, score

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.pieces.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    def count_long(self, unit: str) -> int:
        """Pieces of one unit, in memory and time that grow with its length."""
        score, count = [0.0], [0]
        matches = self._automaton.iter(unit)
        last, found = next(matches, (-1, None))
        for at, char in enumerate(unit):
            best, pieces = score[at] + self.unknown, count[at] + len(char.encode())
            while last == at:
                length, value = found
                value += score[at + 1 - length]
                if value > best:
                    best, pieces = value, count[at + 1 - length] + 1
                last, found = next(matches, (-1, None))
            score.append(best)
            count.append(pieces)
        return count[-1]

    def count_units(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pieces of units of similar size, longest first, side by side."""
        begins = np.cumsum(sizes) - sizes
        data = data[np.arange(sizes.sum()) + np.repeat(starts - begins, sizes)]
        starts = begins
        letters = self.classes[data]
        leading = np.append((data & 0xC0) != 0x80, True)
        first = np.maximum.accumulate(np.where(leading[:-1], np.arange(len(data)), 0))
        char_bytes = np.where(leading[1:], np.arange(len(data)) + 1 - first, 0)
        score = np.full((sizes[0] + 1, len(starts)), -np.inf)
        count = np.zeros((sizes[0] + 1, len(starts)), np.int64)
        score[0] = 0
        state = np.zeros(len(starts), np.int64)
        for at in range(sizes[0]):
            active = np.searchsorted(-sizes, -at, side="left")
            here = starts[:active] + at
            state = self.steps[state[:active], letters[here]]
            unit = np.flatnonzero(char_bytes[here])
            size = char_bytes[here[unit]]
            score[at + 1, unit] = score[at + 1 - size, unit] + self.unknown
            count[at + 1, unit] = count[at + 1 - size, unit] + size
            for lengths, scores in zip(self.lengths, self.scores, strict=True):
                unit = np.flatnonzero(lengths[state])
                if not len(unit):
                    break
                begin = at + 1 - lengths[state[unit]]
                value = score[begin, unit] + scores[state[unit]]
                better = value > score[at + 1, unit]
                unit, begin = unit[better], begin[better]
                score[at + 1, unit] = value[better]
                count[at + 1, unit] = count[begin, unit] + 1
        return count[sizes, np.arange(len(sizes))]

    def count(self, part: TextSlice) -> np.ndarray:
        """Pieces of each text of a slice."""
        if not len(part.data):
            return np.zeros(part.rows, np.int64)
        # The tokenizer puts a space before each text.
        filled = np.flatnonzero(part.offsets[1:] > part.offsets[:-1])
        data = np.insert(part.data, part.offsets[filled], 32)
        part = TextSlice(part.first, data, part.offsets + np.searchsorted(
            filled, np.arange(part.rows + 1)))
        space, broken = data == 32, self.breaks[data]
        begins = broken.copy()
        begins[1:] |= broken[:-1] | (space[1:] & ~space[:-1])
        begins[part.offsets[filled]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        keys, at, inverse = np.unique(part.fingerprints(starts, ends), return_index=True,
                                      return_inverse=True)
        if len(self.known) > REMEMBERED_UNITS:
            self.known.clear()
        keys = keys.tolist()
        new = np.array([i for i, key in enumerate(keys) if key not in self.known], np.int64)
        counted = self._count_distinct(data, starts[at[new]], ends[at[new]])
        self.known.update(zip([keys[i] for i in new], counted.tolist(), strict=True))
        pieces = np.array([self.known[key] for key in keys], np.int64)
        return np.bincount(part.row_of(starts), pieces[inverse], part.rows).astype(np.int64)

    def _count_distinct(self, data: np.ndarray, starts: np.ndarray,
                        ends: np.ndarray) -> np.ndarray:
        sizes = ends - starts
        pieces = np.zeros(len(sizes), np.int64)
        order = np.argsort(-sizes, kind="stable")
        n_long = int(np.searchsorted(-sizes[order], -LONG_UNIT_BYTES, side="left"))
        for i in order[:n_long]:
            pieces[i] = self.count_long(data[starts[i]:ends[i]].tobytes().decode())
        for low in range(n_long, len(order), UNITS_AT_ONCE):
            own = order[low:low + UNITS_AT_ONCE]
            pieces[own] = self.count_units(data, starts[own], sizes[own])
        return pieces


@lru_cache(maxsize=1)
def load_counter(path: str) -> UnigramCounter:
    """Counter over the pieces and scores of a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                   or model.is_unused(i))]
    return UnigramCounter({model.id_to_piece(i): model.get_score(i) for i in ids})


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text; 0 for a null or empty text."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = load_counter(vocabulary)
        counts = [counter.count(part) for part in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return count(text)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document."""
    documents = read_table(spark, tables_dir, "documents")
    path = vocabulary_path("piece_bpe_32k.model")
    return documents.select("doc_id", token_count(F.col("text"), path).alias("n_tokens"))
