"""Compare skew-aware joins with standard joins on data with a hot key."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_tuples
from transfer_atlas.operators.skew import join_lookup


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_spreads_hot_key_across_partitions_and_preserves_rows(
    spark, as_if_large, how
):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id < 2000, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert collect_tuples(joined_df) == collect_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    row_partitions = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert row_partitions.query("key == 0")["task"].value_counts().max() < 1200
