from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tripflow.llm import frames
from tripflow.session import session_settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(frames, "_BROADCAST_BYTES", 0)
    skewed_df = spark.range(4000).withColumn(
        "key", F.greatest(F.col("id"), F.lit(2999))
    )
    lookup_df = skewed_df.filter("key < 3900").groupBy("key").count()
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = frames.salted_join(
            skewed_df,
            lookup_df,
            "key",
            uses="count",
            spread_by="id",
            how="left",
            rows_per_salt=50,
        )
        actual = collect_sorted_rows(
            joined_df.select("id", "count", F.spark_partition_id())
        )
    assert [row[1] for row in actual] == [3000] * 3000 + [1] * 900 + [None] * 100
    partition_ids = [row[2] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < 1200


def test_wide_semi_join_is_exact_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(frames, "_FILTER_WORDS", 2)
    joined_df = frames.semi_join_wide(
        spark.range(-500, 500), spark.range(-700, 700, 7), "id"
    )
    assert collect_sorted_rows(joined_df) == [
        (row_id,) for row_id in range(-497, 500, 7)
    ]
