"""Pack document pieces into as few training sequences as possible, without splitting them further.

Only the length histogram is collected to the driver. The packing plan built from it gives each length a range of
numbered slots, and each piece is assigned the slot that matches its rank among pieces of the same length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.llm.patterns import Layout, plan_layouts
from ticketlake.llm.staging import stored

# Pieces of the same length are ranked in groups. Group size grows with the input only once `_MAX_GROUPS` is reached.
_MIN_GROUP_ROWS = 200
_MAX_GROUPS = 100_000

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length"]
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, carried: str = "token_ids"
) -> DataFrame:
    """Assign each row of `tokenize_into_pieces` a `sequence_id` and an `offset`; sequences are contiguous from 0.

    `carried` is the only extra column passed through. Every row gets its own slot regardless of its id, and empty
    input produces no sequences. Raises ValueError if a length is null or outside the range 1 to `capacity`.
    """
    pieces = stored(pieces.select(*_PIECE_COLUMNS, F.col(carried).alias("carried")))
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for value, count in pieces.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    # Safe to broadcast: the number of slots is bounded by the capacity, regardless of the number of pieces.
    slots = F.broadcast(_build_slots(pieces.sparkSession, plan_layouts(histogram)))
    assigned = (
        _rank_pieces(pieces, histogram)
        .join(slots, "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return assigned.select(
        *_PIECE_COLUMNS,
        F.col("carried").alias(carried),
        F.expr("first_sequence + (rank - first_rank) DIV copies").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids`, plus the `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "token_ids", "doc_ids", "lengths")
    )


def _rank_pieces(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the pieces of each length from 0. To avoid skew, frequent lengths are salted and ranked per group."""
    group_rows = max(_MIN_GROUP_ROWS, int(histogram.sum()) // _MAX_GROUPS)
    group_counts = pa.table(
        {"length": np.arange(len(histogram)), "groups": -(-histogram // group_rows)}
    )
    salted = pieces.join(
        F.broadcast(pieces.sparkSession.createDataFrame(group_counts)), "length"
    )
    salted = salted.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), "groups"))
    base_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    base_ranks = (
        salted.groupBy("length", "group")
        .count()
        .select("length", "group", base_rank.alias("base"))
    )
    row_num = F.row_number().over(
        Window.partitionBy("length", "group").orderBy(
            "doc_id", "piece", "start", "carried"
        )
    )
    return salted.join(F.broadcast(base_ranks), ["length", "group"]).withColumn(
        "rank", F.col("base") + row_num - 1
    )


def _build_slots(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Map each length's rank ranges to the sequences and offsets of a layout, with `copies` pieces per sequence."""
    rows, next_rank, first_sequence = [], {}, 0
    for slots, sequence_count in layouts:
        offset = 0
        for length, copies in slots:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * sequence_count
            rows.append(
                (length, first_rank, next_rank[length], copies, first_sequence, offset)
            )
            offset += copies * length
        first_sequence += sequence_count
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
            _SLOT_COLUMNS,
        )
    )
