"""Tests for packing plans, token pieces and offsets, checked against the tokenizer and best-fit decreasing."""

import bisect
import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_rows, make_df
from ticketlake.llm.packing import assemble_sequences, pack_pieces
from ticketlake.llm.patterns import (
    best_fit_decreasing,
    find_exact_patterns,
    fit_repeats,
    plan_layouts,
)
from ticketlake.llm.queries import packed_documents
from ticketlake.llm.tokenizing import DEFAULT_TOKENIZER, tokenize_into_pieces
from ticketlake.session import map_in_parallel


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_best_fit(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validate_and_count_sequences(rows, capacity: int) -> int:
    """Assert that no sequence has gaps or overlaps or exceeds capacity, and return the sequence count."""
    sequence_lengths: dict[int, int] = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(20))
def test_plan_allocates_one_slot_per_piece(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 70))
    lengths = rng.choice(rng.integers(1, capacity + 1, 1 + seed), 40 * seed)
    histogram = np.bincount(lengths, minlength=capacity + 1)
    slot_counts = Counter()
    for slots, num_sequences in plan_layouts(histogram):
        assert sum(length * count for length, count in slots) <= capacity
        for length, count in slots:
            slot_counts[length] += count * num_sequences
    assert slot_counts == Counter(lengths.tolist())
    assert sum(
        layout.sequences for layout in best_fit_decreasing(histogram)
    ) == reference_best_fit(lengths, capacity)


def test_pattern_fitting_finds_exact_packing_missed_by_best_fit():
    lengths = [5, 3, 2, 4, 3, 3] * 1000 + [4, 4, 2] * 500
    histogram = np.bincount(lengths, minlength=11)
    patterns = find_exact_patterns(histogram)
    assert sorted(map(tuple, patterns)) == [(4, 3, 3), (4, 4, 2), (5, 3, 2), (5, 5, 0)]
    repeats = fit_repeats(patterns, histogram)
    assert repeats.min() >= 0
    assert np.bincount(patterns.ravel(), repeats.repeat(3), 11)[1:] == pytest.approx(
        histogram[1:], abs=1
    )
    assert (
        sum(layout.sequences for layout in plan_layouts(histogram))
        <= 2501
        < reference_best_fit(lengths, 10)
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_packed_token_ids_match_tokenizer_output(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "the",
        "'s",
        "'",
        "é",
        "1",
        ".",
        "\U0001f600",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)),
        *["copy"] * 900,
    ]
    texts += [""] * 9000 + ["after many empty texts"]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, list(enumerate(texts))), tokenizer_file(name), 16
        ),
        16,
    )
    rows = sorted(packed_df.collect())
    token_ids_by_doc = defaultdict(list)
    for row in rows:
        assert row.start == len(token_ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 16
        )
        token_ids_by_doc[row.doc_id] += np.frombuffer(row.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert list(token_ids_by_doc.values()) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]

    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(rows, 16)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)
        for row in rows
    )


def test_null_and_duplicate_doc_ids_get_separate_slots(spark):
    rows = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, [(1, "a b"), (1, "a b"), (1, "c"), (None, None)])
        )
    ).collect()
    assert (len(rows), validate_and_count_sequences(rows, 2048)) == (4, 1)


def test_raises_when_piece_exceeds_capacity(spark):
    pieces_df = make_df(
        spark,
        [(1, 0, 0, 9)],
        **dict.fromkeys(["doc_id", "piece", "start", "length"], "int64")
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces_df, capacity=8, carried="rank")


def test_corpus_packing_efficiency_is_close_to_best_fit(spark, corpus_dirs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    results = map_in_parallel(
        spark,
        lambda corpus_dir: packed_documents(spark, corpus_dir).collect(),
        corpus_dirs,
    )
    for corpus_dir, rows in zip(corpus_dirs, results):
        expected = []
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
            token_ids = np.array(
                tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
            )
            ends = range(len(token_ids), 0, -2048)[::-1]
            for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
                expected.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        end - start,
                        crc32(token_ids[start:end]),
                    )
                )
        assert sorted(row[:5] for row in rows) == sorted(expected)
        assert validate_and_count_sequences(rows, 2048) <= 1.003 * reference_best_fit(
            [row.length for row in rows], 2048
        )
