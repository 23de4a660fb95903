"""Tests that joins against text tables match a plain join, whether salted, broadcast or shuffled."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_row_multiset
from tests.llm.corpus import make_documents_df
from ticketlake.llm import staging
from ticketlake.session import changed_settings

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "60",
}


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    id_col = F.col("id")
    skewed_df = spark.range(9_000).withColumn(
        "hub", F.when(id_col % 3 == 0, 0).when(id_col % 100 != 1, id_col)
    )
    lookup_df = (
        spark.range(8_000)
        .union(spark.range(2, 4))
        .select(id_col.alias("hub"), F.hex(id_col).alias("text"))
    )
    with changed_settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = staging.salted_join(skewed_df, lookup_df, "hub", "id")
        assert to_row_multiset(joined_df) == to_row_multiset(
            skewed_df.join(lookup_df, "hub")
        )
        assert (
            max(
                to_row_multiset(
                    joined_df.select(F.spark_partition_id().alias("task"))
                ).values()
            )
            < 900
        )


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_excludes_same_documents_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", broadcast_rows)
    documents_df = make_documents_df(
        spark, [(1, "a"), (2, "b"), (2, "c"), (3, None), (None, "d")]
    )
    with changed_settings(spark, FORCE_SHUFFLE_CONF):
        filtered_df = staging.exclude_doc_ids(
            documents_df, make_documents_df(spark, [(2, None), (2, None), (None, None)])
        )
        assert to_row_multiset(filtered_df, "doc_id", "text") == {
            (1, "a"): 1,
            (3, None): 1,
            (None, "d"): 1,
        }
