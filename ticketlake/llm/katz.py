"""An n-gram language model with Katz backoff (Katz, 1987), trained on the full corpus without pruning.

    P(w | h) = discounted(h w) / total(h)    if h w was seen
             = alpha(h) P(w | h')            otherwise, where h' is h without its first word

    alpha(h) = (freed(h) / total(h)) / (1 - covered(h) / total(h')), and 1 if h was never seen

`discounted` is a count after Good-Turing discounting, `freed(h)` is the mass discounted from the words that follow h,
and `covered(h)` is the sum of the discounted counts of those words after h'. All are integer multiples of
1 / `COUNT_UNITS`, so sums are order-independent and the stored terms of a backoff weight normalise its distribution
exactly. A context with no freed mass reserves one extra count for backoff, and the mass freed by the unigrams goes to
the unknown word, so no probability is zero.

Texts are tokenised on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Words are identified by
64-bit hashes and assigned IDs roughly in frequency order, which keeps the table keys short.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.totals import sum_of
from ticketlake.llm.arrays import (
    last_occurrence_indices,
    lengths_to_offsets,
    parent_indices,
    inverse_indices,
    representative_indices,
)
from ticketlake.llm.paged import (
    PAGE,
    Columns,
    Lookup,
    PagedTable,
    load_table,
    map_with_lookups,
    pack_pages,
    save_table,
    get_shard_count,
    sum_by_key,
    get_task_count,
    unpack_pages,
    decode_full_keys,
)
from ticketlake.llm.staging import BucketSpec, Workspace, stored
from ticketlake.llm.texts import split_words, split_text_batches
from ticketlake.sources.storage import StoragePath

COUNT_UNITS = 2**16
BLOCK_BYTES = 5 * 2**20

# Word ID 0 is reserved for the unknown word. The end-of-text token is counted as the empty word.
_BEGIN, _FIRST_WORD = 1, 2
_END_HASH = 0

# A block packs many documents into one row: one array per result column, plus a page of their tokens.
_RESULTS = ("doc_id", "n_tokens", "n_known", "base_score", "score")
_DOCUMENTS = (
    "block long, doc_id array<long>, trains array<boolean>, n_tokens array<long>"
)
_WORD_BLOCKS = f"{_DOCUMENTS}, sizes struct<tokens: long, trained: long, words: long>, words {PAGE}, tokens {PAGE}"
_SCORES = "n_known array<long>, base_score array<double>, score array<double>"
_BLOCKS = f"{_DOCUMENTS}, {_SCORES}, n_pending long, tokens {PAGE}"


@dataclass(frozen=True)
class Vocabulary:
    """Word IDs and counts keyed by word hash, with the total token count and the vocabulary size."""

    words: PagedTable
    tokens: int
    size: int


@dataclass(frozen=True)
class NgramLevel:
    """Counts, per-count discounts (in fixed-point units) and context aggregates for n-grams of one length.

    `contexts` holds total, freed and covered. Unigrams have only the empty context, whose sums are stored on the model.
    """

    counts: PagedTable
    discounts: np.ndarray
    contexts: PagedTable | None


@dataclass(frozen=True)
class KatzModel:
    """Model tables keyed by n-gram length, kept on shared storage until the Spark application ends."""

    vocabulary: Vocabulary
    levels: dict[int, NgramLevel]
    unigram_total: int
    unigram_freed: int


def good_turing_discounts(frequencies: dict[int, int], max_count: int) -> np.ndarray:
    """Return fixed-point discounts for counts 0 to `max_count` + 1, given the number of n-grams with each count.

    A count is not discounted if its estimate is undefined or not between 0 and the count, as happens on small corpora.
    """
    discounts = np.zeros(max_count + 2, np.int64)
    singletons = frequencies.get(1, 0)
    cutoff_mass = (max_count + 1) * frequencies.get(max_count + 1, 0)
    for count in range(1, max_count + 1):
        if frequencies.get(count) and cutoff_mass < singletons:
            turing_ratio = (
                (count + 1)
                * frequencies.get(count + 1, 0)
                / (count * frequencies[count])
            )
            discount_ratio = (turing_ratio - cutoff_mass / singletons) / (
                1 - cutoff_mass / singletons
            )
            if 0 < discount_ratio < 1:
                discounts[count] = int(count * (1 - discount_ratio) * COUNT_UNITS)
    return discounts


def train_katz_model(
    documents: DataFrame, order: int = 3, max_discounted_count: int = 5
) -> KatzModel:
    """Train on all n-grams of up to `order` tokens. Duplicate rows are counted, and null text is treated as empty."""
    with Workspace(documents.sparkSession) as workspace:
        return _fit_model(
            _encode_corpus(documents, F.lit(True), None, workspace),
            order,
            max_discounted_count,
        )


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and the log10 probability of each row's full text under two models.

    `score` uses the backoff model and `base_score` uses a unigram model with add-one smoothing. Null or empty text
    consists of only the end-of-text token. Null and duplicate IDs are passed through, and a model trained on no data
    scores 0.
    """
    with Workspace(documents.sparkSession) as workspace:
        return _score_corpus(
            _encode_corpus(documents, F.lit(False), model.vocabulary, workspace),
            model,
            workspace,
            counted=False,
        )


def train_and_score(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    max_discounted_count: int = 5,
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows where `is_training` is true and score all rows, at half the cost of separate calls.

    Texts are tokenised once, and the n-grams shuffled for counting are reused as the lookup requests for their counts.
    """
    with Workspace(documents.sparkSession) as workspace:
        corpus = _encode_corpus(documents, is_training, None, workspace)
        model = _fit_model(corpus, order, max_discounted_count)
        return model, _score_corpus(corpus, model, workspace, counted=True)


def save_katz_model(model: KatzModel, folder: str) -> None:
    """Save a model permanently to a new folder. Metadata is written last, so a partial save cannot be loaded."""
    root = StoragePath(model.vocabulary.words.pages.sparkSession, folder)
    save_table(model.vocabulary.words, root / "words")
    for length, level in model.levels.items():
        save_table(level.counts, root / f"counts-{length}")
        if level.contexts:
            save_table(level.contexts, root / f"contexts-{length}")
    metadata = {
        "vocabulary": [model.vocabulary.tokens, model.vocabulary.size],
        "unigrams": [model.unigram_total, model.unigram_freed],
        "discounts": [
            model.levels[length].discounts.tolist() for length in sorted(model.levels)
        ],
    }
    (root / "model.json").create_json(metadata)


def load_katz_model(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model written by `save_katz_model`."""
    root = StoragePath(spark, folder)
    metadata = (root / "model.json").read_json()
    levels = {}
    for length, discounts in enumerate(metadata["discounts"], start=1):
        contexts = (
            load_table(spark, root / f"contexts-{length}") if length > 1 else None
        )
        levels[length] = NgramLevel(
            load_table(spark, root / f"counts-{length}"), np.array(discounts), contexts
        )
    vocabulary = Vocabulary(load_table(spark, root / "words"), *metadata["vocabulary"])
    return KatzModel(vocabulary, levels, *metadata["unigrams"])


@dataclass(frozen=True)
class _EncodedCorpus:
    """Blocks with tokens encoded as word IDs, plus the result columns that depend only on the vocabulary."""

    blocks: DataFrame
    tokens: int
    vocabulary: Vocabulary


def _get_document_values(block: pa.Table, name: str) -> np.ndarray:
    return block[name][0].values.to_numpy(zero_copy_only=False)


def _weights(block: pa.Table) -> np.ndarray:
    """Return 1 for each training token and 0 for all others."""
    return np.repeat(
        _get_document_values(block, "trains").astype(np.int64),
        _get_document_values(block, "n_tokens"),
    )


def _lookup_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts.take(counts, mode="clip")


def _discounted_counts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * COUNT_UNITS - _lookup_discounts(counts, discounts)


def _reserve_backoff_mass(
    total: np.ndarray | int, freed_mass: np.ndarray | int
) -> tuple:
    return total + (freed_mass == 0), freed_mass + (freed_mass == 0) * COUNT_UNITS


def _encode_corpus(
    documents: DataFrame,
    is_training: Column,
    existing_vocabulary: Vocabulary | None,
    workspace: Workspace,
) -> _EncodedCorpus:
    """Encode words as IDs, using `existing_vocabulary` or a vocabulary built from the training rows."""
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    word_blocks = workspace.store(
        _build_word_blocks(documents, is_training), BucketSpec("block", n_partitions)
    )
    n_tokens, n_training_tokens, n_words = word_blocks.agg(
        *map(sum_of, ["sizes.tokens", "sizes.trained", "sizes.words"])
    ).first()
    vocabulary = existing_vocabulary or _vocabulary(
        word_blocks, n_training_tokens, get_shard_count(n_words)
    )
    smoothed_total = vocabulary.tokens + vocabulary.size + 1

    def encode_block(
        block: pa.Table, word_ids: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        [codes], starts = (
            unpack_pages(block["tokens"]),
            lengths_to_offsets(_get_document_values(block, "n_tokens"))[:-1],
        )
        token_ids = word_ids.take(codes)
        return pa.table(
            {
                **{
                    name: block[name]
                    for name in ("block", "doc_id", "trains", "n_tokens")
                },
                "n_known": [np.add.reduceat(token_ids > 0, starts)],
                "base_score": [
                    np.add.reduceat(
                        np.log10((counts + 1) / smoothed_total).take(codes), starts
                    )
                ],
                "score": [np.zeros(len(starts))],
                "n_pending": [len(token_ids)],
                "tokens": pack_pages([token_ids]),
            }
        )

    lookup = Lookup(
        vocabulary.words.serving(n_words),
        lambda block: unpack_pages(block["words"]),
        added=existing_vocabulary is None,
    )
    bucket_spec = BucketSpec(
        "block", get_task_count(documents.sparkSession, get_shard_count(n_tokens))
    )
    blocks = workspace.store(
        map_with_lookups(word_blocks, [lookup], encode_block, _BLOCKS), bucket_spec
    )
    workspace.release(word_blocks)
    return _EncodedCorpus(blocks, n_tokens, vocabulary)


def _build_word_blocks(documents: DataFrame, is_training: Column) -> DataFrame:
    """Build dictionary-encoded blocks: `words` holds distinct hashes as 32-bit halves, and `tokens` indexes them."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in enumerate(
            split_text_batches(batches, BLOCK_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            words = split_words(pc.ascii_lower(batch["text"]))
            hashes = words.chunk_hashes()
            n_tokens = words.counts + 1
            last_indices = last_occurrence_indices([hashes])
            # Frequent words tend to last occur near the end, so reversing the order gives them small codes.
            distinct_indices = representative_indices(last_indices)[::-1]
            hashes = np.insert(hashes[distinct_indices], 0, _END_HASH)
            training_lengths = n_tokens[np.asarray(batch["trains"])]
            yield pa.record_batch(
                {
                    "block": [block],
                    **{
                        name: pa.ListArray.from_arrays([0, len(batch)], batch[name])
                        for name in ("doc_id", "trains")
                    },
                    "n_tokens": [n_tokens],
                    "sizes": [
                        {
                            "tokens": n_tokens.sum(),
                            "trained": training_lengths.sum(),
                            "words": len(hashes),
                        }
                    ],
                    "words": pack_pages([hashes >> 32, hashes & 0xFFFFFFFF]),
                    "tokens": pack_pages(
                        [
                            np.insert(
                                inverse_indices(distinct_indices, last_indices) + 1,
                                words.offsets[1:],
                                0,
                            )
                        ]
                    ),
                }
            )

    columns = (
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        is_training.eqNullSafe(True).alias("trains"),
    )
    return documents.select(*columns).mapInArrow(tokenise, _WORD_BLOCKS)


def _vocabulary(
    word_blocks: DataFrame, n_training_tokens: int, shards: int
) -> Vocabulary:
    def count_words(block: pa.Table) -> tuple[Columns, Columns]:
        return unpack_pages(block["words"]), [
            np.bincount(unpack_pages(block["tokens"])[0], _weights(block)).astype(
                np.int64
            )
        ]

    def assign_word_ids(shard: int, sums: Columns) -> Columns:
        ranks = np.argsort(np.argsort(-sums[0], kind="stable"))
        return [(_FIRST_WORD + ranks * shards + shard) * (sums[0] > 0), sums[0]]

    words = sum_by_key(
        word_blocks,
        count_words,
        shards,
        2,
        assign_word_ids,
        tally=partial(_count_frequencies, 1),
    )
    return Vocabulary(words, n_training_tokens, words.tally().get(1, 0))


def _extract_ngrams(block: pa.Table, length: int) -> Columns:
    """Return the n-gram ending at each token, left-padding each text with begin markers."""
    columns = unpack_pages(block["tokens"])
    starts = lengths_to_offsets(_get_document_values(block, "n_tokens"))[:-1]
    while len(columns) < length:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][starts] = _BEGIN
    return columns


def _decode_page_ngrams(shards: int, page: pa.Table) -> Columns:
    return decode_full_keys(page["keys"], page["block"][0].as_py(), shards)


def _ngram_suffixes(shards: int, page: pa.Table) -> Columns:
    return _decode_page_ngrams(shards, page)[1:]


def _as_blocks(table: PagedTable) -> DataFrame:
    return table.pages.withColumnRenamed("shard", "block")


def _fit_model(
    corpus: _EncodedCorpus, order: int, max_discounted_count: int
) -> KatzModel:
    """Fit the model, counting only the highest order from the texts and aggregating by suffix for each lower order."""

    def emit_ngram_counts(block: pa.Table) -> tuple[Columns, Columns]:
        return _extract_ngrams(block, order), [_weights(block)]

    def emit_suffix_counts(shards: int, page: pa.Table) -> tuple[Columns, Columns]:
        return _ngram_suffixes(shards, page), unpack_pages(page["values"])

    counts, frequencies, levels = {}, {}, {}
    histogram_fn = partial(_count_frequencies, max_discounted_count + 2)
    blocks = corpus.blocks
    emit_fn = emit_ngram_counts
    max_keys = corpus.tokens
    for length in range(order, 0, -1):
        counts[length] = sum_by_key(
            blocks, emit_fn, get_shard_count(max_keys), tally=histogram_fn
        )
        frequencies[length] = counts[length].tally()
        blocks = _as_blocks(counts[length])
        emit_fn = partial(emit_suffix_counts, counts[length].shards)
        max_keys = sum(frequencies[length].values())
    for length in range(1, order + 1):
        discounts = good_turing_discounts(frequencies[length], max_discounted_count)
        contexts = (
            _aggregate_contexts(counts[length], discounts, levels[length - 1])
            if length > 1
            else None
        )
        levels[length] = NgramLevel(counts[length], discounts, contexts)
    freed_mass = sum(
        int(discount) * frequencies[1].get(count, 0)
        for count, discount in enumerate(levels[1].discounts)
    )
    return KatzModel(
        corpus.vocabulary,
        levels,
        *_reserve_backoff_mass(corpus.vocabulary.tokens, freed_mass),
    )


def _count_frequencies(ceiling: int, values: Columns) -> np.ndarray:
    """Return a histogram of the counts in the last value column, clipping counts to `ceiling`."""
    return np.bincount(np.minimum(values[-1], ceiling))


def _aggregate_contexts(
    counts: PagedTable, discounts: np.ndarray, lower_level: NgramLevel
) -> PagedTable:
    shards = counts.shards
    lower_discounts = lower_level.discounts

    def emit_context_stats(
        page: pa.Table, lower_counts: np.ndarray
    ) -> tuple[Columns, Columns]:
        ngrams, [ngram_counts] = _decode_page_ngrams(shards, page), unpack_pages(
            page["values"]
        )
        return ngrams[:-1], [
            ngram_counts,
            _lookup_discounts(ngram_counts, discounts),
            _discounted_counts(lower_counts, lower_discounts),
        ]

    def finalise(_: int, columns: Columns) -> Columns:
        total, freed_mass, covered_mass = columns
        return [*_reserve_backoff_mass(total, freed_mass), covered_mass]

    suffix_lookup = Lookup(
        lower_level.counts, partial(_ngram_suffixes, shards), added=True
    )
    return sum_by_key(
        _as_blocks(counts),
        emit_context_stats,
        lower_level.counts.shards,
        3,
        finalise,
        [suffix_lookup],
        reply=False,
    )


def _score_corpus(
    corpus: _EncodedCorpus, model: KatzModel, workspace: Workspace, counted: bool
) -> DataFrame:
    blocks = corpus.blocks
    for length in sorted(model.levels, reverse=True):
        previous_blocks = blocks
        blocks = workspace.store(_backoff_step(blocks, model, length, counted))
        workspace.release(previous_blocks)
    return stored(blocks.select(F.inline(F.arrays_zip(*_RESULTS))))


def _backoff_step(
    blocks: DataFrame, model: KatzModel, length: int, counted: bool
) -> DataFrame:
    """Apply one level of the backoff recursion to all tokens still pending at this n-gram length.

    A token that backed off is weighted by the backoff weight of its higher-order context. Tokens whose n-gram was
    seen are resolved. The rest remain in `tokens`, stored as a document index and an n-gram.
    """
    level = model.levels[length]
    backed_off = length < len(model.levels)
    discounts = level.discounts
    unigram_total = model.unigram_total
    unigram_freed = model.unigram_freed
    [n_pending] = blocks.agg(sum_of("n_pending")).first()

    def get_pending_ngrams(block: pa.Table) -> Columns:
        return (
            unpack_pages(block["tokens"])[1:]
            if backed_off
            else _extract_ngrams(block, length)
        )

    def build_lookup(
        table: PagedTable, key_slice: slice, added: bool = False
    ) -> Lookup:
        return Lookup(
            table.serving(n_pending),
            lambda block: get_pending_ngrams(block)[key_slice],
            added,
        )

    column_names, lookups = ["count"], [
        build_lookup(level.counts, slice(-length, None), counted and not backed_off)
    ]
    if level.contexts:
        column_names += ["total"]
        lookups += [build_lookup(level.contexts.only(0, 1), slice(-length, -1))]
    if backed_off:
        column_names += ["failed_total", "freed", "covered"]
        lookups += [build_lookup(model.levels[length + 1].contexts, slice(0, -1))]

    def score_block(block: pa.Table, *columns: np.ndarray) -> pa.Table:
        stats = dict(zip(column_names, columns))
        ngrams = get_pending_ngrams(block)
        doc_indices = (
            unpack_pages(block["tokens"])[0]
            if backed_off
            else parent_indices(_get_document_values(block, "n_tokens"))
        )
        total_units = np.maximum(stats.get("total", unigram_total), 1) * COUNT_UNITS
        unseen_indices = np.flatnonzero(stats["count"] == 0)
        factors = _discounted_counts(stats["count"], discounts) / total_units
        factors[unseen_indices] = 1 if length > 1 else unigram_freed / total_units
        if backed_off:
            backoff_mass = stats["freed"] / (
                np.maximum(stats["failed_total"], 1) * COUNT_UNITS
            )
            factors *= np.where(
                stats["failed_total"] > 0,
                backoff_mass * total_units / (total_units - stats["covered"]),
                1,
            )
        score = _get_document_values(block, "score")
        score = score + np.bincount(doc_indices, np.log10(factors), len(score))
        pending_tokens = pack_pages(
            [column[unseen_indices] for column in (doc_indices, *ngrams[-length:])]
        )
        updates = {
            "score": [score],
            "n_pending": [len(unseen_indices)],
            "tokens": pending_tokens,
        }
        return pa.table(dict(zip(block.column_names, block.columns)) | updates)

    return map_with_lookups(blocks, lookups, score_block, _BLOCKS)
