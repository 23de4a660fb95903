"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from ticketlake.llm.arrays import lengths_to_offsets, parent_indices, ranges
from ticketlake.llm.staging import select_id_and_text
from ticketlake.llm.texts import slice_bytes, split_text_batches, get_utf8_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 16 * 2**20
_ENCODED_BYTES = 2**18
_WORDS_AT_ONCE = 200
# Each task caches token ids for the first words it sees, up to this many bytes of word text.
_KNOWN_BYTES = 8 * 2**20

# Latin and Cyrillic characters that all current Unicode versions classify as letters.
_LETTER_RUN = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481]+$"

# Byte-level BPE maps visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = np.array(
    [
        256 + _HIDDEN_BYTES.index(byte) if byte in _HIDDEN_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row into pieces with `doc_id`, `piece`, `start`, `length` and `token_ids` (little-endian uint32).

    Each document is encoded without adding special tokens, then `end_id` is appended; null or empty text yields only
    `end_id`. Documents longer than `capacity` are split so that the first piece holds the remainder and the rest are
    full. Null and duplicate document ids pass through unchanged. `tokenizer_file` is read on the driver and sent to
    the tasks. It defaults to `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Tokenizer.from_file(tokenizer_file).to_str()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_text_batches(batches, _SLICE_BYTES):
            encoder = encoder or _BatchEncoder(tokenizer_json)
            start = 0
            for ids, offsets in encoder.encode(batch["text"]):
                yield _build_pieces_batch(
                    batch["doc_id"].slice(start),
                    np.insert(ids, offsets[1:], end_id),
                    offsets,
                    capacity,
                )
                start += len(offsets) - 1

    return select_id_and_text(documents).mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def _build_pieces_batch(
    doc_ids: pa.Array, ids_with_eos: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    rows = parent_indices(piece_counts)
    piece_indices = ranges(0, piece_counts)
    ends = token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": slice_bytes(
                ids_with_eos.astype("<u4").view(np.uint8),
                4 * lengths_to_offsets(lengths),
            ).cast(pa.binary()),
        }
    )


class _BatchEncoder:
    """Encode texts in small batches, yielding a flat token id array and per-text offsets for each batch.

    Plain byte-level BPE pre-tokenizes with a fixed regex, and tokens never cross a split point. For these tokenizers,
    each distinct word in a batch is encoded at most once, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._token_bytes = None
        if _is_plain_byte_level(tokenizer):
            vocabulary = tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            added_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
            self._cuts = _SplitPoints(added_tokens)
            self._runs_stay_whole = not any(map(str.isalpha, added_tokens))
            self._merger = Tokenizer(tokenizer.model)
            self._merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
            # Seed the cache with one word so that even a batch of empty texts has a dictionary.
            self._known_words = pa.array([b" "])
            self._known_ids = self._ids_of_words(self._known_words)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            self._whole(texts)
            if self._token_bytes is None
            else self._by_distinct_word(texts)
        )

    def _whole(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            _encode_with_offsets(self._tokenizer, batch.to_pylist())
            for batch in _iter_text_batches(texts)
        )

    def _by_distinct_word(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, text_offsets = [], []
        for batch in _iter_text_batches(texts):
            data, text_bounds = get_utf8_buffers(batch)
            split_points = self._cuts.of_texts(data, text_bounds)
            words.append(slice_bytes(data, split_points).cast(pa.binary()))
            text_offsets.append(np.searchsorted(split_points, text_bounds))
        # Encode all chunks together so they share one dictionary, with the cached words first.
        encoded, start = pa.chunked_array(
            [self._known_words, *words]
        ).dictionary_encode(), len(self._known_words)
        distinct_words = encoded.chunk(0).dictionary
        ids_by_word = pa.concat_arrays(
            [self._known_ids, self._ids_of_words(distinct_words.slice(start))]
        )
        num_cached = (
            np.searchsorted(get_utf8_buffers(distinct_words)[1], _KNOWN_BYTES, "right")
            - 1
        )
        self._known_words, self._known_ids = distinct_words.slice(
            0, num_cached
        ), ids_by_word.slice(0, num_cached)
        for offsets in text_offsets:
            word_indices = [
                chunk.indices for chunk in encoded.slice(start, offsets[-1]).chunks
            ]
            ordered_ids, start = (
                ids_by_word.take(pa.concat_arrays(word_indices)),
                start + offsets[-1],
            )
            yield ordered_ids.values.to_numpy(), ordered_ids.offsets.to_numpy()[offsets]

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        is_letter_run = (
            np.asarray(pc.match_substring_regex(words.view(pa.string()), _LETTER_RUN))
            & self._runs_stay_whole
        )
        order = np.argsort(~is_letter_run, kind="stable")
        words = words.take(order)
        num_runs = np.count_nonzero(is_letter_run)
        id_chunks = chain(
            self._of_letter_runs(words.slice(0, num_runs)),
            self._of_any_words(words.slice(num_runs)),
        )
        ids = np.concatenate([np.zeros(0, np.uint32), *id_chunks])
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), get_utf8_buffers(words)[1]
        )
        return pa.ListArray.from_arrays(offsets, ids).take(
            np.argsort(order, kind="stable")
        )

    def _of_letter_runs(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Pass letter runs directly to the BPE model in its byte-level alphabet, as the regex would not split them."""
        for batch in _iter_text_batches(words):
            data, bounds = get_utf8_buffers(batch)
            mapped_text = (
                np.insert(_ALPHABET.take(data), bounds[1:], ord(" "))
                .tobytes()
                .decode("utf-16-le")
            )
            starts = (bounds + np.arange(len(bounds)))[:-1:_WORDS_AT_ONCE].tolist()
            inputs = [
                mapped_text[start:end]
                for start, end in pairwise([*starts, len(mapped_text)])
            ]
            yield _encode_with_offsets(self._merger, inputs)[0]

    def _of_any_words(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Encode words with the full tokenizer, concatenating them only where the boundary is a valid split point."""
        data, bounds = get_utf8_buffers(words)
        input_bounds = bounds[
            ~self._cuts.between_bytes(data)[bounds]
            | (np.arange(len(bounds)) % _WORDS_AT_ONCE == 0)
        ]
        return (
            ids
            for ids, _ in self._whole(slice_bytes(data, input_bounds).cast(pa.string()))
        )


class _SplitPoints:
    """Find byte-level regex boundaries where text can be split without changing how either side is pre-tokenized."""

    def __init__(self, added_tokens: list[str]):
        def build_lookup(values: Iterable[int], exclude: str = "") -> bytes:
            included = set(values) - set(exclude.encode())
            return bytes(byte in included for byte in range(256))

        reserved = "".join(added_tokens)
        printable = range(ord("!"), ord("~") + 1)
        self._printable = build_lookup(printable)
        self._letters = build_lookup(ascii_letters.encode())
        self._marks = build_lookup(punctuation.encode(), f"_{reserved}")
        self._breaks = build_lookup(b"\t\n\r", reserved)
        # In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
        visible = chain(printable, range(0xC3, 0xE1), range(0xE4, 0x100))
        self._openers = build_lookup(
            visible, "".join(token[:1] for token in added_tokens)
        )

    def between_bytes(self, data: np.ndarray) -> np.ndarray:
        """Flag offsets in `[0, len(data)]` where a space follows printable ASCII or punctuation follows a letter."""
        is_split = np.zeros(len(data) + 1, bool)
        before = data[:-1]
        after = data[1:]
        is_split[1:-1] = _byte_mask(before, self._printable) & (after == ord(" "))
        is_split[1:-1] |= _byte_mask(before, self._letters) & _byte_mask(
            after, self._marks
        )
        return is_split

    def of_texts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return all split offsets. A word keeps one leading space; a tab or line break just before it is isolated."""
        is_split = self.between_bytes(data)
        can_start_word = np.append(_byte_mask(data, self._openers), False)
        is_split[text_bounds], can_start_word[text_bounds] = True, False
        is_break = _byte_mask(data, self._breaks) & can_start_word[1:]
        is_split[:-1] |= is_break | ((data == ord(" ")) & can_start_word[1:])
        is_split[1:] |= is_break
        return np.flatnonzero(is_split)


def _byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def _encode_with_offsets(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
        list(map(len, ids))
    )


def _iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        batch["text"]
        for batch in split_text_batches(
            [pa.record_batch({"text": texts})], _ENCODED_BYTES
        )
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(model := tokenizer.model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii()
            and " " not in token.content
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
