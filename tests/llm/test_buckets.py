"""Tests for finding LSH buckets that contain multiple nodes."""

import re
from collections import Counter
from unittest.mock import Mock

from pyspark.sql.functions import spark_partition_id

from tests.support import bag, get_final_plan, frame
from wharfline.llm import buckets
from wharfline.llm.workspace import CheckpointWorkspace
from wharfline.session import changed_settings

HOT_BUCKET = -1
BANDS = [(node, [HOT_BUCKET, node // 3, 10_000 + node, None]) for node in range(4000)]
MEMBERS = [
    (bucket, node) for node, bands in BANDS for bucket in bands if bucket is not None
]


def test_computes_exact_bucket_sizes_with_one_shuffle(spark):
    bands_df = frame(spark, "node long, bands array<long>", BANDS)

    with CheckpointWorkspace(spark) as workspace:
        spy = Mock(wraps=workspace)
        actual = bag(
            buckets.find_shared_buckets(bands_df, spy).select("bucket", "node", "size")
        )
        checkpointed_dfs = (call.args[0] for call in spy.keep.call_args_list)
        plan = get_final_plan(
            next(df for df in checkpointed_dfs if "size" in df.columns)
        )

    sizes = Counter(bucket for bucket, _ in MEMBERS)
    assert actual == Counter((b, node, sizes[b]) for b, node in MEMBERS if sizes[b] > 1)
    assert len(re.findall(r"Exchange hashpartitioning\((?!node)", plan)) == 1


def test_hot_bucket_does_not_cause_partition_skew(spark):
    members_df = frame(spark, "bucket long, node long", MEMBERS)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

    with CheckpointWorkspace(spark) as workspace, changed_settings(
        spark, no_coalesce_conf
    ):
        shared_df = buckets._drop_singleton_buckets(members_df, workspace)
        row_counts = bag(shared_df.select("bucket", spark_partition_id()))

    hot_counts = [
        count for (bucket, _), count in row_counts.items() if bucket == HOT_BUCKET
    ]
    assert sum(hot_counts) == 4000 and max(hot_counts) < 1500
