"""Greedy WordPiece token counting in linear time.

Longest-match-first tokenization normally backtracks after every piece. Here each node of the
vocabulary trie stores how many pieces are emitted when matching fails there and the node at which
matching resumes, so every byte is read once and no piece is materialized. See Song et al., "Fast
WordPiece Tokenization" (EMNLP 2021).
"""

from collections import deque
from collections.abc import Callable, Iterable
from functools import lru_cache

from pyspark.sql import DataFrame

from windlake.llm.tasks import WORD_CACHE_SIZE, map_text

_ROOT = 0
_NO_STATE = -1


class PieceAutomaton:
    """A vocabulary trie with failure links and the number of pieces that each link pops."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.edges: list[dict[int, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in sorted(vocabulary)}
        self.failure = [_NO_STATE] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.pops[node] = _ROOT, 1
                else:
                    self._link(parent, byte, node)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word's greedy tokenization, or 0 if it has none."""
        edges = self.edges
        failure = self.failure
        pops = self.pops
        node, n_pieces = _ROOT, 0
        for byte in b" " + word:
            while byte not in edges[node]:
                n_pieces += pops[node]
                node = failure[node]
                if node == _NO_STATE:
                    return 0
            node = edges[node][byte]
        while node > _ROOT:
            n_pieces += pops[node]
            node = failure[node]
        return n_pieces if node == _ROOT else 0

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self.edges[node].setdefault(byte, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _link(self, parent: int, byte: int, node: int) -> None:
        fallback = self.failure[parent]
        n_pops = self.pops[parent]
        while fallback != _NO_STATE and byte not in self.edges[fallback]:
            fallback, n_pops = self.failure[fallback], n_pops + self.pops[fallback]
        if fallback != _NO_STATE:
            self.failure[node], self.pops[node] = self.edges[fallback][byte], n_pops


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` per input row, without a shuffle.

    Words are split on ASCII whitespace and may have any length. A word that cannot be tokenized
    with the vocabulary (see `read_vocabulary`) counts as one unknown token. Null and empty texts
    count 0, and rows with null or duplicate ids are counted like any other. Other columns are
    ignored, and an empty input returns no rows.
    """
    automaton = PieceAutomaton(vocabulary)

    def make_counter() -> Callable[[bytes], tuple[int, int, int]]:
        count_word = lru_cache(WORD_CACHE_SIZE)(automaton.count)

        def count_text(text: bytes) -> tuple[int, int, int]:
            piece_counts = list(map(count_word, text.split()))
            n_unknown = piece_counts.count(0)
            return len(piece_counts), sum(piece_counts) + n_unknown, n_unknown

        return count_text

    counts = map_text("n_words long, n_tokens long, n_unknown long", make_counter)
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
