"""Tests for the physical plan properties that determine whether jobs scale to large datasets."""

import re
import sys
import zipfile
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from meterlake import TripStore
from meterlake.errors import MeterlakeError
from meterlake.jobs.maintenance import get_stored_versions
from meterlake.models.segments import (
    FEATURES,
    SCALED_FEATURES,
    build_segment_cohort,
    with_scaled_features,
)
from meterlake.operators import reports
from meterlake.operators.joins import KeySet, LookupTable, broadcast_if_small
from meterlake.operators.versions import get_latest_versions
from meterlake.plans import estimates, ingestion, quality, trends, zones
from meterlake.session import session_settings, ship_package
from meterlake.sources.tables import enriched_trips, read_table
from meterlake.workspace import make_unique_path, get_shared_dir


@pytest.fixture
def explained(spark, capsys):
    def explain(df, mode="formatted"):
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


def test_report_uses_column_pruning_and_predicate_pushdown(
    spark, small_tables, explained
):
    plan = explained(
        reports.REVENUE_BY_PAYMENT.of_trips(enriched_trips(spark, small_tables))
    )
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 6
    assert "LessThanOrEqual(total_amount,500.0)" in plan and "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_trip_quantiles,
        estimates.approx_daily_routes,
        estimates.approx_frequent_routes,
        estimates.sampled_trip_type_report,
        ingestion.csv_schema_inference,
        quality.cleaning_funnel,
        trends.reversed_trip_revenue,
        trends.weekday_hour_demand,
        zones.zone_fare_percentiles,
        zones.zone_peak_load,
        zones.top_routes_by_time_of_day,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_prune_columns_and_avoid_python_udfs_and_cross_joins(
    spark, small_tables, explained, query
):
    plan = explained(query(spark, small_tables))
    assert not re.search("Python|Cartesian|NestedLoop|tolls_amount", plan)


def test_get_latest_versions_applies_partial_window_group_limit_before_shuffle(
    spark, small_tables, explained
):
    plan = explained(
        get_latest_versions(read_table(spark, small_tables, "trip_feed")), "simple"
    )
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_lookup_is_broadcast_only_within_size_threshold(spark, small_tables, explained):
    trips = read_table(spark, small_tables, "trips")
    lookup_df = read_table(spark, small_tables, "zones").withColumnRenamed(
        "locationid", "pulocationid"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in explained(
            trips.join(broadcast_if_small(lookup_df), "pulocationid")
        )
        assert "Broadcast" not in explained(
            trips.join(broadcast_if_small(lookup_df, max_bytes=1000), "pulocationid")
        )


def test_workspace_uses_checkpoint_dir_without_local_fallback_on_cluster(spark):
    assert make_unique_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MeterlakeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_large_merge_prefilters_stored_ids_and_shuffles_them_once(
    spark, explained, odd_tables
):
    store = TripStore(spark, make_unique_path(spark, "trip-store"))
    store.replace(enriched_trips(spark, odd_tables))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ids = KeySet(spark.range(10).toDF("trip_id"), "trip_id", max_bytes=0)
        plan = explained(get_stored_versions(store, ids), "simple")
    store_subplan, _ = plan.split("Exchange hashpartitioning(trip_id")[1:]
    assert "_bits" in store_subplan and "FileScan" in store_subplan


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_key_set_membership_is_independent_of_broadcast_threshold(spark, max_bytes):
    key_set = KeySet(
        spark.range(0, 3000, 3).selectExpr("nullif(id, 0) AS key"), "key", max_bytes
    )
    df = spark.range(2000).selectExpr("id", "IF(id < 600, NULL, int(id)) AS key")
    member_ids = list(range(600, 2000, 3))
    assert sorted(row.id for row in key_set.members(df).collect()) == member_ids
    assert {row.id for row in key_set.candidates(df).collect()} >= set(member_ids)
    assert sorted(row.id for row in key_set.others(df).collect()) == sorted(
        set(range(2000)) - set(member_ids)
    )


def test_large_lookup_avoids_hot_and_null_key_skew_and_matches_left_join(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 0 END AS key"
    )
    lookup_df = spark.range(0, 60_000, 3).selectExpr("id AS key", "-id AS value")
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = LookupTable(lookup_df, "key", max_bytes=0).join(
            skewed_df, skewed_df.id
        )
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)
    assert (
        sum(partition_sizes) == 60_000
        and joined_df.exceptAll(skewed_df.join(lookup_df, "key", "left")).isEmpty()
    )


def test_shipped_package_is_importable_on_executors(spark):
    def count_package_archives(_):
        archives = (
            zipfile.ZipFile(path) for path in sys.path if zipfile.is_zipfile(path)
        )
        return sum("meterlake/session.py" in archive.namelist() for archive in archives)

    ship_package(spark)
    assert (
        spark.sparkContext.parallelize([0], 1).map(count_package_archives).first() >= 1
    )
