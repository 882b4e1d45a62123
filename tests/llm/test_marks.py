"""Tests for the packed self-join shared by the deduplication operators."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from dealerlake.llm import marks
from tests.support import final_plan


@pytest.mark.parametrize(("fan_out", "shuffles"), [(100, 2), (3, 6)])
@pytest.mark.parametrize("report", [marks.report_all, marks.report_later])
def test_chunking_and_extra_shuffles_preserve_join_result(
    spark, monkeypatch, report, fan_out, shuffles
):
    monkeypatch.setattr(marks, "CHUNK_MARKS", 4000)
    monkeypatch.setattr(marks, "MAX_FAN_OUT", fan_out)
    row_id = col("id")
    join_key = when(row_id % 3 == 0, 7).otherwise(xxhash64(F.hash(row_id) % 30_000))
    df = spark.range(0, 90_000, numPartitions=3).select(
        join_key, row_id % 2, 50 - row_id % 97, row_id
    )

    occurrences_by_key = defaultdict(list)
    expected = defaultdict(list)
    for row in df.collect():
        occurrences_by_key[row[:2]].append(row[2:])
    for duplicates in (
        sorted(group) for group in occurrences_by_key.values() if len(group) > 1
    ):
        for owner, value in duplicates[report is marks.report_later :]:
            expected[owner].append(value)

    def to_marks(batch) -> list[np.ndarray]:
        return np.array_split(np.stack(batch.columns), 5, axis=1)

    result = marks.join_equal_keys(
        df.toDF(*"abcd"), to_marks, report, 90_000, key_rows=2
    )
    assert dict(result.collect()) == {
        owner: sorted(values) for owner, values in expected.items()
    }
    assert final_plan(result).count("Exchange") == shuffles
