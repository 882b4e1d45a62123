"""Tests comparing sketch estimates with exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from dealerlake.analytics import queries, sketches
from tests.support import run_reference_sql, collect_sorted


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def period_and_channel(row):
    return row["_periodo"], (row["canal"] or "").upper() or None


def assert_close_in_rank(sorted_values, estimates):
    tolerance = 0.001 * len(sorted_values) + 1
    for percentile, estimate in zip(sketches.PERCENTILES, estimates, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percentile / 100 * len(sorted_values)
            <= max_rank + tolerance
        )


def test_frequent_keys_include_all_heavy_hitters_and_no_rare_keys(spark, data_dir):
    rows = run_reference_sql("layers/cleaned_history", data_dir).to_pylist()
    keys = ((name, row[name]) for row in rows for name in sketches.KEY_COLUMNS)
    counts = Counter((name, value) for name, value in keys if value)
    actual = collect_sorted(queries.approx_frequent_keys(spark, data_dir))
    assert {key for key in counts if counts[key] >= 0.005 * len(rows)} <= {
        row[:2] for row in actual
    }
    for name, value, estimate, total in actual:
        assert total == len(rows)
        assert (
            counts[name, value] >= 0.0025 * total >= abs(estimate - counts[name, value])
        )


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    num_rows, row_id = 600_000, col("id")
    phone = when(row_id % 3 == 0, "hot").when(row_id % 200 == 1, "warm")
    df = spark.range(num_rows, numPartitions=12).select(
        lit("2025-03").alias("_periodo"),
        lit("WEB").alias("canal"),
        when(row_id % 200 == 0, "edge")
        .otherwise(phone.otherwise(row_id.cast("string")))
        .alias("telefono_cliente"),
        row_id.cast("decimal(18,2)").alias("monto_total"),
    )
    assert_close_in_rank(
        range(num_rows), collect_sorted(sketches.amount_quantiles(df))[0][3:]
    )

    distinct_count = df.select("telefono_cliente").distinct().count()
    estimates_df = sketches.estimate_unique_customers(
        sketches.build_customer_sketches(df)
    )
    assert estimates_df.first()["customers"] == pytest.approx(distinct_count, rel=0.05)

    frequent_keys_df = sketches.find_frequent_keys(df, ["telefono_cliente"])
    counts = dict(
        collect_sorted(frequent_keys_df.select("key_value", "estimated_rows"))
    )
    assert {"hot", "edge"} <= set(counts) <= {"hot", "edge", "warm"}
    assert counts["edge"] == pytest.approx(num_rows / 200, abs=0.0025 * num_rows)
