"""Tests for key matching, shard assignment and paged storage."""

import pickle
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ticketlake.llm import arrays, paged
from ticketlake.llm.staging import write_table
from ticketlake.llm.texts import split_words
from ticketlake.sources.storage import StoragePath

BOUNDARY_VALUES = st.sampled_from(
    [
        0,
        2**63 - 1,
        *(
            2**bits - delta
            for bits in (7, 8, 15, 16, 23, 31, 32, 47)
            for delta in (0, 1)
        ),
    ]
)


@settings(deadline=None)
@given(st.lists(st.lists(BOUNDARY_VALUES | st.integers(0, 300)), min_size=1))
def test_separately_packed_pages_unpack_together(pages):
    packed = [
        paged.pack_pages([np.array(page, np.int64), np.arange(len(page))])
        for page in pages
    ]
    expected = [(value, index) for page in pages for index, value in enumerate(page)]
    assert list(zip(*paged.unpack_pages(pa.chunked_array(packed)))) == expected


@settings(deadline=None)
@given(
    st.lists(st.tuples(BOUNDARY_VALUES, BOUNDARY_VALUES)),
    st.sampled_from([1, 2, 7, 4097, 100_000]),
)
def test_sharded_keys_are_deduplicated_and_round_trip(keys, num_shards):
    assignment = paged._assign_shards(
        list(np.array(keys, np.int64).reshape(-1, 2).T), num_shards
    )
    messages, decoded_keys = (
        paged._build_shard_messages(pa.table({"block": [0]}), assignment),
        [],
    )
    for row_index, shard in enumerate(messages["shard"].to_pylist()):
        assert 0 <= shard < num_shards
        decoded_keys += zip(
            *paged.decode_full_keys(
                messages["keys"].slice(row_index, 1), shard, num_shards
            )
        )
    assert len(decoded_keys) == len(set(keys))
    assert [decoded_keys[index] for index in assignment.places()] == keys


@pytest.mark.parametrize("varying", range(3))
def test_skewed_keys_are_balanced_across_shards_regardless_of_dtype(varying):
    keys = [
        np.arange(200_000) % 50_000 if index == varying else np.full(200_000, 2)
        for index in range(3)
    ]
    shards = paged._assign_shards(keys, 100).shards
    assert len(shards) == 50_000 and np.bincount(shards).max() < 650
    assert np.array_equal(
        shards,
        paged._assign_shards([column.astype(np.int32) for column in keys], 100).shards,
    )


def test_last_occurrence_indices_resolves_hash_collisions():
    columns = list(np.random.default_rng(0).integers(0, 70, (3, 300_000)))
    last_indices = arrays.last_occurrence_indices(columns)
    assert all(np.array_equal(column[last_indices], column) for column in columns)
    assert len(set(last_indices.tolist())) == len(set(zip(*columns)))


def test_word_hashes_depend_on_every_byte_and_length():
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(50)
        for suffix_len in range(12)
        for char in "ab\x00é"
    ]
    hashes = (
        split_words(pa.array([" ".join(words), None, "\n".join(words)]))
        .chunk_hashes()
        .tolist()
    )
    assert len(set(zip(words * 2, hashes))) == len(set(words)) == len(set(hashes))


def test_unpickled_arrays_are_summed_about_as_fast_as_local_arrays():
    def time_sum(values: np.ndarray) -> float:
        start = time.thread_time()
        paged._sum_by_index([values], np.zeros(len(values), np.int32), 1)
        return time.thread_time() - start

    local_values = np.arange(10**6)
    unpickled_values = pickle.loads(pickle.dumps(local_values))
    assert min(map(time_sum, [unpickled_values] * 5)) < 4 * min(
        map(time_sum, [local_values] * 5)
    )


def test_pages_are_written_without_dictionary_encoding(spark, tmp_path):
    pages_df = spark.createDataFrame(pa.table({"keys": [[b"page"]] * 100})).coalesce(1)
    write_table(pages_df, StoragePath(spark, f"{tmp_path}/pages"))
    [file] = Path(tmp_path, "pages").glob("*.parquet")
    assert not any(
        "DICTIONARY" in encoding
        for encoding in pq.read_metadata(file).row_group(0).column(0).encodings
    )


def test_load_table_rejects_incompatible_format(spark, tmp_path):
    Path(tmp_path, "_shape.json").write_text('{"shards": 1, "width": 1}')
    with pytest.raises(ValueError, match="another format"):
        paged.load_table(spark, StoragePath(spark, str(tmp_path)))
