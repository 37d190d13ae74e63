"""Counts WordPiece tokens in linear time, without materializing the tokens.

Greedy longest-match tokenization runs as an automaton over a trie of the vocabulary. Each node
stores how many tokens to emit and which failure link to follow when the next character does not
match (Song et al., "Fast WordPiece tokenization", EMNLP 2021). No character is read twice.
Counting takes a single scan with no shuffle; only the automaton, whose size is determined by the
vocabulary, is sent to the executors.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ledgerline.llm.batches import TextBatch, map_text_batches, make_struct_array
from ledgerline.llm.rows import with_struct_fields

CONTINUATION_MARK = "##"
_SENTENCEPIECE_WORD_START = "▁"

# Trie roots for word-initial and continuation pieces, and the sentinel for a failed match.
_WORD_START, _INSIDE_WORD, _NO_MATCH = 0, 1, -1


def read_sentencepiece_vocabulary(path: str) -> list[str]:
    """Read a SentencePiece model's vocabulary in WordPiece format: `un`, `##believ`, `##able`.

    A single character may both start and continue a word. Control, unknown and byte pieces are
    excluded.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        stripped = piece.lstrip(_SENTENCEPIECE_WORD_START)
        if len(stripped) == 1 or stripped != piece:
            vocabulary.add(stripped)
        if len(stripped) == 1 or stripped == piece:
            vocabulary.add(CONTINUATION_MARK + stripped)
    return sorted(vocabulary - {""})


class LongestMatchAutomaton:
    """A WordPiece vocabulary trie with failure links and failure pop counts."""

    def __init__(self, vocabulary: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_NO_MATCH] * len(self._children)
        self._popped = [0] * len(self._children)

        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE_WORD, 1
                    continue
                fallback = self._failure[parent]
                popped = self._popped[parent]
                while (
                    fallback != _NO_MATCH and character not in self._children[fallback]
                ):
                    fallback, popped = (
                        self._failure[fallback],
                        popped + self._popped[fallback],
                    )
                if fallback != _NO_MATCH:
                    self._failure[node] = self._children[fallback][character]
                    self._popped[node] = popped

    def _insert(self, piece: str) -> int:
        stripped = piece.removeprefix(CONTINUATION_MARK) or piece
        node = _WORD_START if stripped == piece else _INSIDE_WORD
        for character in stripped:
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node

    def count(self, word: str) -> int:
        """Return the number of longest-match tokens in `word`, or 0 if it cannot be tokenized."""
        children = self._children
        failure = self._failure
        popped = self._popped
        node, n_tokens = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                node, n_tokens = failure[node], n_tokens + popped[node]
                if node == _NO_MATCH:
                    return 0
            node = children[node][character]
        while node not in (_INSIDE_WORD, _NO_MATCH):
            node, n_tokens = failure[node], n_tokens + popped[node]
        return n_tokens if node == _INSIDE_WORD else 0


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown`, all 0 for null or empty text.

    Text is split on whitespace, and each punctuation mark or symbol is a separate word. Case is
    preserved. A word that cannot be tokenized with the vocabulary counts as one unknown token.
    """
    automaton = LongestMatchAutomaton(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        words = TextBatch(texts).tokens(r"[^\s\p{P}\p{S}]", singly=r"\S")
        tokens_per_word = np.fromiter(
            map(automaton.count, words.vocabulary.to_pylist()), np.int64
        )
        return make_struct_array(
            n_words=words.per_text,
            n_tokens=words.sum_per_text(np.maximum(tokens_per_word, 1)[words.ids]),
            n_unknown=words.sum_per_text((tokens_per_word == 0)[words.ids]),
        )

    counts = map_text_batches(
        "text", count_batch, "n_words long, n_tokens long, n_unknown long"
    )
    return with_struct_fields(docs, counts)
