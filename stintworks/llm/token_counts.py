"""Token counting for unigram tokenizers, without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, and a Viterbi pass tracks the best score and its
token count at each position. No lattice or backpointers are stored.

Counts match the ``tokenizers`` library's ``Unigram`` model with the ``Metaspace`` pre-tokenizer:

- every space is replaced by ``▁`` and starts a word, and the marker is prepended if the text lacks one;
- scores are summed in double precision, and ties go to the path with the longest final piece;
- an out-of-vocabulary character scores 10 below the lowest-scoring piece. Consecutive ones are fused into a single
  unknown token or, with byte fallback, count as one token per UTF-8 byte.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from stintworks.llm.frames import map_texts

WORD_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# Limits for the per-task cache of token counts by word.
_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 32


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores, and whether unknown characters fall back to byte tokens."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    def __post_init__(self) -> None:
        if not self.scores or "" in self.scores:
            raise ValueError("A vocabulary needs at least one piece, and no empty one")

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load piece scores from a SentencePiece model of any type. Control and byte pieces never match text."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(scores, byte_fallback=any(model.is_byte(i) for i in ids))


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``n_tokens`` for every row, including duplicates.

    Null or empty texts have 0 tokens, and runtime is linear in text length. The ``keep`` columns may contain nulls, and
    one named ``n_tokens`` is overwritten. Empty input gives empty output.
    """

    def make_batch_counter():
        count_word_tokens = _TokenCountCache(_Viterbi(vocabulary)).__getitem__

        def count_batch(texts: pa.Array):
            return [
                [
                    sum(map(count_word_tokens, _words(text)))
                    for text in texts.to_pylist()
                ]
            ]

        return count_batch

    return map_texts(docs, make_batch_counter, "n_tokens bigint", keep)


def _words(text: str) -> list[str]:
    """Split a text on spaces and word-start markers, returning the words without their markers."""
    return text.replace(WORD_MARK, " ").removeprefix(" ").split(" ") if text else []


class _Viterbi:
    def __init__(self, vocabulary: UnigramVocabulary):
        self._pieces = vocabulary.scores
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def count(self, word: str) -> int:
        """Return the token count of the highest-scoring segmentation of a word, given without its marker."""
        marked_word = WORD_MARK + word
        best_scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        # Matches are ordered by end position, longest first, which is also the tie-breaking order.
        matches = self._automaton.iter(marked_word)
        match = next(matches, None)
        for position, character in enumerate(marked_word):
            best_score, count = -math.inf, 0
            while match and match[0] == position:
                length, score = match[1]
                if best_scores[-length] + score > best_score:
                    best_score = best_scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                character not in self._pieces
                and best_scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                added_tokens = (
                    len(character.encode())
                    if self._byte_fallback
                    else int(not prev_is_unknown)
                )
                best_score = best_scores[-1] + self._unknown_score
                count = counts[-1] + added_tokens
            prev_is_unknown = is_unknown
            best_scores.append(best_score)
            counts.append(count)
        return counts[-1]


class _TokenCountCache(dict):
    """A cache of token counts by word, computed on first lookup."""

    def __init__(self, viterbi: _Viterbi):
        self._viterbi = viterbi

    def __missing__(self, word: str) -> int:
        count = self._viterbi.count(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count
