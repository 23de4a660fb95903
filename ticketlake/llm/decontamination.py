"""Detect training documents that leak benchmark items.

Items are indexed with BM25 weights. Each document is split into overlapping passages that serve as queries, and
block-max WAND retrieves all items whose score reaches their threshold. Each candidate is then verified against the
whole document. An item's threshold is at most the score of its lowest-scoring n-gram of `run_words` words, and every
such n-gram in a document falls within one passage, so retrieval never misses a verbatim leak. The documents are not
shuffled.

Text is split into lowercase alphanumeric words, so matching ignores case, punctuation and whitespace.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticketlake.llm.arrays import parent_indices, ranges, splitmix64, window_hashes
from ticketlake.llm.staging import Workspace, select_id_and_text, stored
from ticketlake.llm.texts import Words, split_words, split_text_batches
from ticketlake.llm.wand import InvertedIndex

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_SLICE_BYTES = 2**19
_ROUNDING_FACTOR = 1 - 1e-9
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "bm25": pa.float64(),
        "verbatim": pa.bool_(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A leak is verbatim if the document contains `run_words` consecutive words of the item, or all of a shorter item.
    A retrieved item also counts as leaked if shared n-grams of `overlap_words` words cover at least `min_overlap` of
    both its question and its answer. Items shorter than `overlap_words` are indistinguishable from ordinary prose
    and are never reported.
    """

    run_words: int = 13
    overlap_words: int = 5
    min_overlap: float = 0.6
    passage_words: int = 32


def parse_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split `text`, returning `item_id`, `question` and `answer`. The last of multiple sentences is the answer."""
    question = F.regexp_extract("text", r"(?s)\A(.*[.?!]\s)\s*\S", 1)
    answer = F.when(question != "", F.substr("text", F.length(question) + 1))
    question_or_text = F.when(question != "", question).otherwise(F.col("text"))
    return benchmark.select(
        "item_id", question_or_text.alias("question"), answer.alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_words: int = 1_000_000,
) -> DataFrame:
    """Return one row per pair of a `documents` row and an item (`item_id`, `question`, `answer`) that it leaks.

    The columns are `doc_id`, `item_id`, the `bm25` score of the best passage, `verbatim`, `question_overlap` and
    `answer_overlap`. Null text is treated as empty, and a question or answer with no words has a null overlap and
    need not match. Items are deduplicated; null and duplicate ids pass through unchanged.

    Each index is sent to every task, so its size is capped by `max_index_words`. Each additional index requires
    another pass over the documents.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    with Workspace(spark) as workspace:
        item_batches = _batch_items(
            workspace.store(_add_bm25_weights(items, rule, workspace)), max_index_words
        )
        leaks = [
            stored(
                texts.mapInArrow(
                    _ItemIndex(batch, rule).leaks, from_arrow_schema(_LEAK_SCHEMA)
                )
            )
            for batch in item_batches
        ]
    return (
        reduce(DataFrame.union, leaks)
        if leaks
        else spark.createDataFrame([], from_arrow_schema(_LEAK_SCHEMA))
    )


def _split_normalized_words(texts: pa.Array) -> Words:
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_words(pc.utf8_lower(cleaned), _SEPARATORS)


def _add_bm25_weights(
    items: DataFrame, rule: LeakRule, workspace: Workspace
) -> DataFrame:
    """Return each item's `words`, question word count (`asked`) and BM25 term `weights` computed over all items."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            words = _split_normalized_words(batch["text"])
            question_lengths = _split_normalized_words(batch["question"]).counts
            word_lists = pa.ListArray.from_arrays(
                words.offsets, words.values().cast(pa.string())
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": word_lists,
                    "asked": question_lengths,
                }
            )

    text = F.concat_ws(" ", "question", "answer").alias("text")
    texts = items.select(
        F.col("item_id").cast("long"), F.col("question").cast("string"), text
    )
    tokenized = texts.mapInArrow(
        tokenize, "item_id long, words array<string>, asked long"
    ).distinct()
    tokenized = tokenized.where(F.size("words") >= rule.overlap_words).withColumn(
        "item", F.monotonically_increasing_id()
    )
    tokenized = workspace.store(tokenized)
    item_count, mean_length = tokenized.agg(
        F.count("*"), F.avg(F.size("words"))
    ).first()

    occurrences = tokenized.select(
        "item", F.size("words").alias("length"), F.explode("words").alias("term")
    )
    postings = occurrences.groupBy("item", "length", "term").agg(
        F.count("*").alias("times")
    )
    doc_freqs = postings.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log1p((item_count - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    saturation = F.col("times") + K1 * (
        1 - B + B * F.col("length") / (mean_length or 1)
    )
    entries = F.collect_list(
        F.struct("term", idf * F.col("times") * (K1 + 1) / saturation)
    )
    weights = (
        postings.join(doc_freqs, "term")
        .groupBy("item")
        .agg(F.map_from_entries(entries).alias("weights"))
    )
    return tokenized.join(weights, "item")


def _batch_items(items: DataFrame, max_words: int) -> Iterator[list[Row]]:
    batch, word_count = [], 0
    for item in items.toLocalIterator():
        if batch and word_count + len(item.words) > max_words:
            yield batch
            batch, word_count = [], 0
        batch.append(item)
        word_count += len(item.words)
    if batch:
        yield batch


class _ItemIndex:
    """An index over a size-limited batch of items, used within tasks to retrieve and verify leak candidates."""

    def __init__(self, items: list[Row], rule: LeakRule):
        term_to_id = {
            term: term_id
            for term_id, term in enumerate(
                sorted({term for item in items for term in item.words})
            )
        }
        self._rule = rule
        self._vocabulary = pa.array(term_to_id, pa.large_binary())
        self._items = [
            (
                item.item_id,
                np.array([term_to_id[word] for word in item.words]),
                item.asked,
            )
            for item in items
        ]
        self._thresholds = [self._threshold(item.words, item.weights) for item in items]
        # Normalise weights by each item's threshold so that a single search handles all thresholds.
        postings = [
            (term_to_id[term], item_index, weight / self._thresholds[item_index])
            for item_index, item in enumerate(items)
            for term, weight in item.weights.items()
        ]
        self._index = InvertedIndex(*map(np.array, zip(*postings)))

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            words = _split_normalized_words(batch["text"])
            terms = (
                pc.index_in(words.values(), self._vocabulary).fill_null(-1).to_numpy()
            )
            leak_rows = []
            for row, hits in groupby(
                self._retrieved(words, terms), key=lambda hit: hit[0]
            ):
                ngrams = _DocumentNgrams(
                    terms[words.offsets[row] : words.offsets[row + 1]]
                )
                for item, bm25 in {item: bm25 for _, item, bm25 in hits}.items():
                    if match := self._verified(ngrams, *self._items[item]):
                        leak_rows.append(
                            {
                                "doc_id": batch["doc_id"][row].as_py(),
                                "bm25": bm25,
                                **match,
                            }
                        )
            yield pa.RecordBatch.from_pylist(leak_rows, _LEAK_SCHEMA)

    def _threshold(self, words: list[str], weights: dict[str, float]) -> float:
        n = min(self._rule.run_words, len(words))
        min_score = min(
            sum(map(weights.get, set(words[start : start + n])))
            for start in range(len(words) - n + 1)
        )
        return _ROUNDING_FACTOR * min(
            min_score, self._rule.min_overlap * sum(weights.values())
        )

    def _retrieved(
        self, words: Words, terms: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Search every passage and return the hits as sorted (row index, item index, BM25 score) tuples."""
        width = max(self._rule.passage_words, self._rule.run_words)
        stride = width - self._rule.run_words + 1
        passage_counts = 1 + -(-np.maximum(words.counts - width, 0) // stride)
        rows = parent_indices(passage_counts)
        positions = (words.offsets[rows] + stride * ranges(0, passage_counts))[
            :, None
        ] + np.arange(width)
        queries = np.append(terms, -1)[
            np.where(positions < words.offsets[rows + 1, None], positions, -1)
        ]
        hits = self._index.search(queries)
        return sorted(
            (rows[query], item, relative_score * self._thresholds[item])
            for query, item, relative_score in hits
        )

    def _verified(
        self,
        ngrams: _DocumentNgrams,
        item_id: int | None,
        terms: np.ndarray,
        question_length: int,
    ) -> dict | None:
        rule = self._rule
        is_verbatim = ngrams.coverage(terms, rule.run_words) > 0
        question_overlap, answer_overlap = (
            ngrams.coverage(part, rule.overlap_words)
            for part in (terms[:question_length], terms[question_length:])
        )
        if is_verbatim or all(
            overlap is None or overlap >= rule.min_overlap
            for overlap in (question_overlap, answer_overlap)
        ):
            return {
                "item_id": item_id,
                "verbatim": is_verbatim,
                "question_overlap": question_overlap,
                "answer_overlap": answer_overlap,
            }
        return None


class _DocumentNgrams:
    """The n-gram hashes of one document, sorted on demand and cached per n-gram length."""

    def __init__(self, terms: np.ndarray):
        self._hashes = splitmix64(terms + 2)
        self._by_length: dict[int, np.ndarray] = {}

    def coverage(self, terms: np.ndarray, n: int) -> float | None:
        """Return the fraction of `terms` covered by n-grams found in the document, capping `n` at `len(terms)`."""
        n = min(n, len(terms))
        if n == 0:
            return None
        if n not in self._by_length:
            self._by_length[n] = np.sort(window_hashes(self._hashes, n))
        doc_hashes = self._by_length[n]
        query_hashes = window_hashes(splitmix64(terms + 2), n)
        match_counts = np.searchsorted(
            doc_hashes, query_hashes, "right"
        ) - np.searchsorted(doc_hashes, query_hashes)
        return float(np.mean(np.convolve(match_counts, np.ones(n)) > 0))
