import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from tagtide.classifier.model import WordModel
from tagtide.classifier.scoring import predict_held_out, predict_rows
from tagtide.plans.checkpoints import (
    BROADCAST_LIMIT_SETTING,
    checkpoint,
    checkpoint_and_clean_shuffle,
    measure,
    get_checkpoint_dir,
    write_table,
)
from tagtide.plans.joins import LookupJoiner, lookup_join
from tagtide.plans.matrix import BLOCK_WIDTH, WeightMatrix
from tagtide.plans.ranking import number_rows, top_k, top_k_per_group
from tagtide.plans.rows import coalesce_splits, with_row_key
from tagtide.queries import classifier, hashtags, reports, storage
from tagtide.queries.inputs import table
from tagtide.sources.filesystem import Files
from tests.building import frame
from tests.comparing import assert_rows, rows_of, shuffle_files


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("save", [checkpoint, write_table])
def test_materialized_results_report_row_count_size_and_metrics(spark, save):
    df = frame(
        spark,
        "text STRING, tags ARRAY<STRING>",
        [("x" * 5000, ["y" * 3000]), (None, None)],
    )
    materialized = save(df, texts=count("text"))
    assert (materialized.rows, materialized.metrics) == (2, {"texts": 1})
    assert 8000 < materialized.size < 8500
    assert rows_of(materialized.frame) == rows_of(df)
    assert save(df.where("false")).rows == 0


def test_checkpoint_can_clean_up_upstream_shuffle_files(spark):
    files_before = shuffle_files(spark)
    materialized = checkpoint_and_clean_shuffle(
        spark.range(100).groupBy(col("id") % 2).count(), total=F.sum("count")
    )
    assert shuffle_files(spark).keys() <= files_before.keys()
    assert (materialized.rows, materialized.metrics) == (2, {"total": 100})
    assert_rows(materialized.frame, [(0, 50), (1, 50)])


def test_discard_deletes_only_its_own_files(spark):
    upstream = write_table(spark.range(10))
    downstream = write_table(upstream.frame.where("id < 2"))
    paths = upstream.frame.inputFiles()
    upstream.discard()
    measure(downstream.frame).discard()
    assert paths and not any(map(Files(spark).exists, paths))
    assert_rows(downstream.frame, [(0,), (1,)])


def test_lookup_join_broadcasts_only_within_size_limit(spark, plan_of):
    lookup = checkpoint(spark.range(100))
    assert "BroadcastHashJoin" in plan_of(lookup_join(spark.range(10), lookup, "id"))
    assert "Broadcast" not in plan_of(
        LookupJoiner(spark.range(10), "id").join(lookup, may_broadcast=False)
    )
    spark.conf.set(BROADCAST_LIMIT_SETTING, lookup.size - 1)
    try:
        assert "Broadcast" not in plan_of(lookup_join(spark.range(10), lookup, "id"))
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


def test_broadcast_limit_is_cumulative_across_lookup_joins(spark, plan_of):
    session = spark.newSession()
    lookup = checkpoint(session.range(100))
    joiner = LookupJoiner(session.range(10), "id")
    session.conf.set(BROADCAST_LIMIT_SETTING, 2 * lookup.size)
    assert ["Broadcast" in plan_of(joiner.join(lookup)) for _ in range(4)] == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(salting_spark, how):
    df = salting_spark.range(0, 3000, 1, 4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup = checkpoint(
        salting_spark.range(2000).selectExpr("int(id DIV 2) AS key", "id AS value")
    )
    assert rows_of(lookup_join(df, lookup, "key", how)) == rows_of(
        df.join(lookup.frame, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(salting_spark):
    skewed_df = salting_spark.range(0, 32_000, 1, 32).selectExpr(
        "if(id % 10 = 0, id, 7L) AS key"
    )
    salting_spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup_join(
            skewed_df, checkpoint(salting_spark.range(32_000).toDF("key")), "key"
        )
        partition_sizes = [
            size for _, size in rows_of(joined_df.groupBy(spark_partition_id()).count())
        ]
    finally:
        salting_spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 32_000 / 3


def test_only_hot_keys_are_salted_and_buckets_scale_with_row_count(salting_spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 9 = 1 THEN -2 ELSE id DIV 3 END AS key"
    )
    df = salting_spark.range(0, 9000, 1, 4).selectExpr(key_expr, "'mine' AS _salt")
    joiner = LookupJoiner(df, "key")
    assert_rows(
        df.select("key", joiner.parts.alias("parts")).where("parts > 1").distinct(),
        [(-1, 8), (-2, 2)],
    )
    joined_df = joiner.join(checkpoint(df.select("key").distinct()))
    assert_rows(joined_df.groupBy("_salt").count(), [("mine", 9000)])


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group(spark, k):
    df = spark.range(3000).selectExpr("id % 2 AS parity", "id")
    expected = [(i % 2, i, (2999 - i) // 2 + 1) for i in range(3000 - 2 * k, 3000)]
    assert_rows(top_k_per_group(df, ["parity"], [desc("id")], k), expected)


def test_top_k_merges_in_multiple_stages_for_large_k(spark, monkeypatch, plan_of):
    monkeypatch.setattr("tagtide.plans.ranking.MERGE_ROWS", 100)
    ranking = top_k(spark.range(3000), [desc("id")], 50)
    assert plan_of(ranking).count("hashpartitioning(_salt") == 3
    assert_rows(ranking, [(3000 - rank, rank) for rank in range(1, 51)])


@pytest.mark.parametrize("one_task_rows", [10, 1000])
def test_rows_are_numbered_without_gaps(spark, one_task_rows):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        numbered = number_rows(spark.range(200), [desc("id")], "number", one_task_rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert_rows(numbered.frame, [(199 - i, i) for i in range(200)])


def test_row_keys_are_unique_and_independent_of_input_order(spark):
    rows = [("a", None), (None, "a"), ("b", "c"), ("b", "c")]
    forward_result, reversed_result = (
        rows_of(with_row_key(frame(spark, "x STRING, y STRING", data).coalesce(1)))
        for data in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert len({key for *_, key in forward_result}) == len(rows)


def test_argmax_across_blocks_does_not_reshuffle_sums(spark, plan_of):
    label = 2 * BLOCK_WIDTH + 1
    entries = frame(
        spark,
        "word STRING, label INT, weight BIGINT",
        [("a", 1, 2), ("a", label, 2), ("b", label, 1)],
    )
    matrix = WeightMatrix.pack(entries, ["word"], "label", "weight", label + 1)
    words_df = frame(
        spark,
        "post INT, word STRING",
        [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "unknown")],
    )
    argmax_df = matrix.heaviest_by(words_df, ["post"]).select(
        "post", "best_column", "best_sum"
    )
    last_shuffle_input = re.findall(r"\) Exchange\nInput (.*)", plan_of(argmax_df))[-1]
    assert re.findall(r"(\w+)#", last_shuffle_input) == ["post", "_best"]
    assert_rows(argmax_df, [(1, 1, 4), (2, label, 3), (3, None, None)])


def test_argmax_tie_tolerance_is_relative_to_global_max(spark):
    weights = {0: 1 - 1.6e-9, 1: 1 - 0.8e-9, 39: 1.0}
    entries = frame(
        spark,
        "word STRING, label INT, weight DOUBLE",
        [("a", n, weights.get(n, 0.0)) for n in range(40)],
    )
    matrix = WeightMatrix.pack(entries, ["word"], "label", "weight", 40)
    argmax_df = matrix.heaviest_by(
        frame(spark, "post INT, word STRING", [(1, "a")]), ["post"], tolerance=1e-9
    )
    assert_rows(argmax_df.select("best_column", "best_sum"), [(1, 1.0)])


def test_predict_rows_does_not_shuffle_or_sort(spark, plan_of):
    entries = frame(
        spark,
        "word STRING, label INT, weight BIGINT",
        [("cat", 0, 2), ("cat", 1, 2), ("dog", 1, 1)],
    )
    df = frame(
        spark,
        "text STRING, user_description STRING",
        [("cat", "cat"), ("dog cat", None), (None, None)],
    )
    scored_df = predict_rows(
        df, WeightMatrix.pack(entries, ["word"], "label", "weight", 2), []
    )
    assert not any(node in plan_of(scored_df) for node in ("Exchange", "Sort"))
    assert_rows(scored_df, [(0, 4), (1, 3), (None, None)])


def test_map_side_scoring_of_unique_ids_preserves_predictions(spark, data_dir, plan_of):
    session = spark.newSession()
    posts_df = table(session, data_dir, "topic_posts")
    model = WordModel.train(posts_df, top_words=10)
    expected = rows_of(predict_held_out(posts_df, model))
    session.conf.set(BROADCAST_LIMIT_SETTING, model.weights.table.size)
    map_side_df = predict_held_out(posts_df, model)
    assert "ArrowEvalPython" in plan_of(map_side_df) and "SortMergeJoin" not in plan_of(
        map_side_df
    )
    assert_rows(map_side_df, expected)


def test_coalesce_splits_keeps_high_parallelism_for_large_scans(spark):
    assert (
        coalesce_splits(spark.range(0, 10**9, 1, 80_000)).rdd.getNumPartitions()
        == 10_000
    )


def test_scans_prune_unused_columns(spark, data_dir, plan_of):
    assert "ReadSchema: struct<hashtags:array<string>>" in plan_of(
        hashtags.top_hashtag_list(spark, data_dir)
    )
    nested_plan = plan_of(storage.flatten_nested_posts(spark, data_dir))
    assert (
        "indices" not in nested_plan
        and "screen_name" not in nested_plan
        and "Exchange" not in nested_plan
    )


def test_weekly_rankings_parse_timestamps_once_and_limit_groups_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(reports.top_topic_streaks(spark, data_dir))
    assert plan.count("gettimestamp") == 1
    assert "IsNotNull(country_code)" in plan
    assert "row_number(), 5, Partial" in plan


def test_scoring_stays_in_jvm_and_uses_only_equi_joins(spark, data_dir, plan_of):
    plan = plan_of(classifier.classifier_metrics(spark, data_dir))
    assert not any(
        node in plan
        for node in ("Python", "CartesianProduct", "NestedLoop", "SortMergeJoin")
    )
