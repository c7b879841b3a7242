"""Test multi-hop shard routing and salting of hot keys."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from forecourt.llm import parcels
from forecourt.llm.shards import SHARD_BYTES_SETTING, ShardedCorpus, lookup_key_counts
from forecourt.llm.tables import find_hot_keys, salted_join
from forecourt.llm.texts import hash_texts
from forecourt.session import session_settings
from tests.llm.corpus import make_documents, prose
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize(("fan_out", "hops"), [(1000, 1), (7, 2), (4, 3)])
def test_routes_texts_and_key_counts_for_any_hop_count(
    spark, monkeypatch, fan_out, hops
):
    rng = random.Random(22)
    texts = [prose(rng, rng.randint(0, 1)) for _ in range(900)]
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    with session_settings(spark, {SHARD_BYTES_SETTING: "400"}):
        corpus = ShardedCorpus(make_documents(spark, texts))

    def extract_keys(shard):
        return shard.routing.keys(hash_texts(shard.texts)), shard.doc_ids

    def build_output_columns(shard, replies):
        counts, first_doc_ids = lookup_key_counts(replies, extract_keys(shard)[0])
        return [
            shard.texts.view(pa.string()),
            counts,
            np.where(counts > 1, first_doc_ids, shard.doc_ids),
        ]

    counts_df = corpus.receive(
        corpus.tally(extract_keys),
        build_output_columns,
        "text string, n bigint, first bigint",
    )
    assert len(corpus.routing.spans) == hops
    assert_rows_equal(
        counts_df, [(text, texts.count(text), texts.index(text)) for text in texts]
    )
    assert "ReusedExchange" in get_physical_plan(counts_df)


def test_salted_join_distributes_hot_key_across_partitions(spark, spread_out):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 0, id) AS key"
    )
    key_counts_df = docs_df.groupBy("key").count()
    joined_df = salted_join(
        docs_df, key_counts_df, ["key"], find_hot_keys(key_counts_df, "key", "count")
    )
    assert_rows_equal(joined_df, docs_df.join(key_counts_df, "key").collect())
    assert (
        max(Counter(joined_df.select(spark_partition_id()).collect()).values()) < 5000
    )
