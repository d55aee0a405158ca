import os
import random

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal
from windlake.llm.token_counts import PieceAutomaton, count_tokens
from windlake.llm.vocabularies import read_vocabulary


def greedy_tokenize(word, vocabulary, longest=64):
    prefixed_word, start, n_pieces = b" " + word, 0, 0
    while start < len(prefixed_word):
        ends = range(min(len(prefixed_word), start + longest), start, -1)
        start = next(
            (end for end in ends if prefixed_word[start:end] in vocabulary), None
        )
        if start is None:
            return 0
        n_pieces += 1
    return n_pieces


@pytest.mark.parametrize("seed", range(20))
def test_automaton_count_matches_greedy_longest_match(seed):
    rng = random.Random(seed)

    def random_letters(max_length):
        return bytes(rng.choices(b"abc", k=rng.randint(1, max_length)))

    vocabulary = {
        rng.choice([b" ", b"", b""]) + random_letters(5) for _ in range(10 + 3 * seed)
    }
    automaton = PieceAutomaton(vocabulary)
    for word in (random_letters(14) for _ in range(500)):
        assert automaton.count(word) == greedy_tokenize(word, vocabulary)


def test_handles_wordpiece_continuations_and_counts_unknown_words_as_one_token(
    spark, tmp_path
):
    (tmp_path / "vocab.txt").write_text("un\n##aff\n##able\nable\n##s\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    docs = documents(spark, [(1, "unaffable  ables\naff unaffx")])
    assert_rows_equal(count_tokens(docs, vocabulary), [(1, 4, 3 + 2 + 1 + 1, 2)])
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs published tokenizer files"
)
@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken"])
def test_counts_tokens_in_edge_case_rows_with_published_vocabularies(spark, file):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], file))
    assert greedy_tokenize(b"the", vocabulary) == 1
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        words = (text or "").encode().split()
        piece_counts = {
            word: greedy_tokenize(word, vocabulary, longest=16) for word in set(words)
        }
        expected.append((doc_id, len(words), sum(map(piece_counts.get, words)), 0))
    assert_rows_equal(
        count_tokens(documents(spark, EDGE_CASE_ROWS), vocabulary), expected
    )
