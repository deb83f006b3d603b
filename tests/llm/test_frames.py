from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import spark_partition_id

from intentcast.llm.components import connected_components
from intentcast.llm.frames import CheckpointWorkspace
from intentcast.operators.skew import salted_join
from intentcast.session import session_settings
from tests.compare import assert_rows
from tests.llm.corpora import LARGE_DATA_CONF, make_df


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(spark):
    skewed_df = spark.range(300).selectExpr(
        "id", "IF(id < 200, 0, IF(id < 290, id, NULL)) AS k"
    )
    lookup_df = spark.range(250).selectExpr("id AS k", "-id AS value")
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(skewed_df, lookup_df, "k", "id", "left")
        assert_rows(joined_df, skewed_df.join(lookup_df, "k", "left").collect())
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.k == 0}) > 2


def test_workspace_cleans_up_only_its_own_checkpoints(spark):
    with CheckpointWorkspace(spark) as outer:
        outer_df = outer.store(spark.range(3))
        with CheckpointWorkspace(spark) as inner:
            inner_file = Path(
                urlparse(inner.store(spark.range(3)).inputFiles()[0]).path
            )
            assert inner_file.exists()
        assert not inner_file.exists()
        assert outer_df.count() == 3


def test_connected_components_handles_shuffled_path_star_and_duplicate_edges(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 130))]
    edges += [(300, 301), (301, 300), (400, 400)]
    roots = dict(
        connected_components(make_df(spark, edges, "a long, b long")).collect()
    )
    star_roots = dict.fromkeys([*range(101, 130), 199], 100)
    assert roots == dict.fromkeys(range(1, 40), 0) | star_roots | {301: 300}
