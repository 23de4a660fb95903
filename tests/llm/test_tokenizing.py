"""Tests that word-by-word encoding matches full-text tokenization. All texts are synthetic."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer

from tests.llm.test_packing import tokenizer_file
from ticketlake.llm import tokenizing

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\n\n\t\r\v\x1c\x85\xa0\xad\u1680\u2003\u2028\u3000\x00",
    *".,'_<|>-1²éß×÷ɏĠяҁ҂中\u0301\U0001f600",
    *["the", "The", "ing", "s", "'s", "'re", "a", "ab", "<|endoftext|>", "a.b", "x\ny"],
]


def encode_texts(
    encoder: tokenizing._BatchEncoder, texts: list[str]
) -> list[list[int]]:
    chunks = encoder.encode(pa.array(texts))
    return [
        token_ids[start:end].tolist()
        for token_ids, offsets in chunks
        for start, end in pairwise(offsets)
    ]


@pytest.mark.parametrize(
    "added",
    [
        [],
        ["ab"],
        ["a.b", "x\ny", "\t\t"],
        [AddedToken("the", single_word=True), AddedToken("-1", single_word=True)],
    ],
)
def test_word_encoding_matches_full_text_encoding_across_batches(monkeypatch, added):
    monkeypatch.setattr(tokenizing, "_KNOWN_BYTES", 3000)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(0)
    tokenizer.add_tokens(added)
    encoder = tokenizing._BatchEncoder(tokenizer.to_str())
    random_batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(20))) for _ in range(2000)]
        for _ in range(3)
    ]
    codepoint_texts = [
        f"a{char}b {char}{char}, {char}" for char in map(chr, range(0x500))
    ]
    for texts in [
        ["", ""],
        *random_batches,
        random_batches[0],
        codepoint_texts,
        [""],
        ["the"],
        ["the"],
        ["q" * 5000],
    ]:
        assert encode_texts(encoder, texts) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_each_word_is_tokenized_once_across_contexts_and_batches(monkeypatch):
    encoder = tokenizing._BatchEncoder(Tokenizer.from_file(tokenizer_file()).to_str())
    encode_counts = Counter()
    original_ids_of_words = encoder._ids_of_words

    def spy_ids_of_words(words: pa.Array) -> pa.Array:
        encode_counts.update(words.cast(pa.string()).to_pylist())
        return original_ids_of_words(words)

    monkeypatch.setattr(encoder, "_ids_of_words", spy_ids_of_words)
    for text in ["A word, a word.\nA word", "A café word? A café"]:
        encode_texts(encoder, [text])
    assert encode_counts == Counter(
        ["A", " word", ",", " a", ".", "\n", " café", "?", " A"]
    )
