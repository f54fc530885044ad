"""Metrics over several tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from voltstack.plans import jobs, quality


def test_nothing_is_missing_once_the_dimensions_are_refreshed(spark, sf0001):
    rows = jobs.cross_table_metrics(spark, sf0001, refreshed_to="2024-12-31 00:00:00").collect()
    assert [r.value for r in rows] == [0, 0, 0]


def test_a_users_own_metric_looks_into_a_second_table(spark):
    tables = {"ORDERS": spark.createDataFrame([(1,), (2,), (3,)], "k int"), "LIMITS": spark.createDataFrame([(1, 1), (2, 0)], "k int, most int")}
    rule = lambda orders, limits: orders.groupBy("k").count().join(limits, "k").where("count > most").agg(F.count("*"))
    metric = quality.TableMetric("OVER_LIMIT", "ORDERS", ("K",), rule, ("LIMITS",))
    rows = quality.measure_tables([metric], tables, "2024-01-01 00:00:00")
    (logged,) = quality.to_metric_log(rows).collect()
    assert (logged.metric_name, logged.table_name, logged.column_names, logged.value) == ("OVER_LIMIT", "ORDERS", ["K"], 1)
