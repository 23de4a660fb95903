"""Property-based tests of the array, word and page helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_on_whitespace
from ticketlake.llm.arrays import distinct_rows, lengths_to_offsets
from ticketlake.llm.paged import pack_pages, unpack_pages
from ticketlake.llm.texts import split_words, split_text_batches

TEXTS = st.lists(st.none() | st.text("ab é\n\t\x0b\x1c \x00"), max_size=8)


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 5, 2**20, 2**40])] * 3), max_size=40)
)
def test_distinct_rows_returns_sorted_rows_and_inverse_indices(rows):
    distinct, inverse_indices = distinct_rows(
        list(np.array(rows, np.int64).reshape(-1, 3).T)
    )
    assert list(zip(*distinct)) == sorted(set(rows))
    assert list(zip(*(column[inverse_indices] for column in distinct))) == rows


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=1))
def test_pack_and_unpack_pages_round_trip(pages):
    values = np.array([value for page in pages for value in page], np.int64)
    packed = pack_pages(
        [values, values // 3], lengths_to_offsets(list(map(len, pages)))
    )
    for i, page in enumerate(pages):
        columns = unpack_pages(pa.chunked_array([packed.slice(i, 1)]))
        assert [column.tolist() for column in columns] == [
            page,
            [value // 3 for value in page],
        ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 400))
def test_split_text_batches_preserves_all_words(texts, max_bytes):
    actual = []
    for batch in split_text_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], max_bytes
    ):
        words = split_words(batch["text"])
        actual += words.joined(np.arange(words.offsets[-1]), words.counts).to_pylist()
    assert actual == [" ".join(split_on_whitespace(text)) for text in texts]
