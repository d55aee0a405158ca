"""Check the vectorized tokenizer against a reference regex. All texts are synthetic."""

import random
import re

import numpy as np

from windlake.llm.templates import LITERAL, NAME, NUMBER, UNIT, Tokens

TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,/:]\d+)*|[$€£¥](?=\d)|%(?<=\d%)")


def test_tokens_match_regex_and_values_map_one_to_one_to_casefolded_text():
    rng = random.Random(0)
    characters = "qQxXéÉßẞﬁσςΣ数𝔞²017٣.,/:$€%_ \n\0😀"
    texts = ["".join(rng.choices(characters, k=rng.randrange(40))) for _ in range(3000)]
    expected = [TOKEN.findall(text) for text in texts]
    tokens = Tokens([text.encode() for text in texts])

    assert tokens.lengths.tolist() == list(map(len, expected))
    words = [word.casefold() for matches in expected for word in matches]
    pairs = set(zip(words, tokens.values.tolist(), strict=True))
    assert len(pairs) == len(set(words)) == len(np.unique(tokens.values))


def test_classifies_token_kinds_and_normalizes_equivalent_forms():
    kinds = Tokens(
        [b"The Maria NASA paid $1,200.50 for Twelve miles at 5% and she"]
    ).kinds
    assert kinds.tolist() == [
        *(LITERAL, NAME, LITERAL, LITERAL, UNIT, NUMBER, LITERAL),
        *(NUMBER, UNIT, LITERAL, NUMBER, UNIT, LITERAL, LITERAL),
    ]
    original = Tokens(["Straße miles she".encode()])
    variant = Tokens([b"", b"STRASSE Mile him"])
    assert original.values.tolist() == variant.values.tolist()


def test_handles_empty_batch_empty_texts_and_invalid_utf8():
    assert Tokens([]).lengths.tolist() == []
    assert Tokens([b"", b" .", b"a\xffb\xc3", b"\xa9c"]).lengths.tolist() == [
        0,
        0,
        2,
        1,
    ]
