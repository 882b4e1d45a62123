"""Match dealer claims to reported requests by phone number, within an event-time tolerance.

Records can arrive arbitrarily late and still match, so all distinct records are retained in a table
partitioned by month. Each micro-batch is joined only with the partitions within its tolerance
window. Hashes dominate the record size, so they are shuffled as binary and stored as hex strings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    trunc,
    unhex,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from dealerlake.columns import EVENT_TIME, MONEY, PHONE, RECORD_HASH
from dealerlake.functions.hashing import hash_to_hex
from dealerlake.functions.parsing import to_utc_date
from dealerlake.functions.text import is_valid_phone, month_text
from dealerlake.periods import list_periods
from dealerlake.storage.scratch import Materializer, temporary_tables
from dealerlake.storage.tables import PeriodTable, gathered
from dealerlake.streaming.runner import batch_label

MATCH_MINUTES = 120

# Approximate maximum number of records per side that one task compares for a time bucket.
RECORDS_PER_SALT = 2000

_MONTH = "event_month"
_SLOT_KEY = [PHONE, "slot"]
_RECORD_SCHEMA = (
    f"side string, {RECORD_HASH} string, {PHONE} string, {EVENT_TIME} timestamp, total {MONEY}, "
    f"{_MONTH} string"
)
_MATCH_SCHEMA = (
    f"claim_hash string, report_hash string, {PHONE} string, claim_ts timestamp, "
    f"report_ts timestamp, claimed_total {MONEY}, reported_total {MONEY}, {_MONTH} string"
)


def record_table(spark: SparkSession, base: str) -> PeriodTable:
    """Return the table of distinct claim and report records processed so far."""
    return PeriodTable(spark, f"{base}/matchable_records", _RECORD_SCHEMA, _MONTH)


def match_table(spark: SparkSession, base: str) -> PeriodTable:
    """Return the table of matches from completed micro-batches, partitioned by claim month."""
    return PeriodTable(spark, f"{base}/claim_matches", _MATCH_SCHEMA, _MONTH)


def append_matches(
    claims: DataFrame,
    report: DataFrame,
    base: str,
    tolerance_minutes: int = MATCH_MINUTES,
) -> DataStreamWriter:
    """Join two cleaned streams and append each match once, when its second record arrives."""
    spark = claims.sparkSession
    records = record_table(spark, base)
    matches = match_table(spark, base)
    start, end = (
        trunc(to_utc_date(EVENT_TIME, offset), "month")
        for offset in (-tolerance_minutes, tolerance_minutes)
    )
    months = transform(sequence(start, end, expr("INTERVAL 1 MONTH")), month_text)
    candidate_month = explode(months).alias(_MONTH)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_df, batch_id)
        records.recover()
        with temporary_tables(spark, "matching") as materialize:
            incoming_df = materialize(_with_hash_bytes(batch_df).distinct())
            periods = list_periods(incoming_df.select(candidate_month), _MONTH)
            existing_df = _with_hash_bytes(records.read(periods))
            new_df = materialize(
                incoming_df.join(existing_df, ["side", RECORD_HASH], "anti")
            )
            flagged_df = new_df.withColumn("is_new", lit(True))
            matched_df = find_new_matches(
                flagged_df.unionByName(existing_df, allowMissingColumns=True),
                tolerance_minutes,
                materialize,
            )
            matched_df = matched_df.withColumn(
                _MONTH, month_text(to_utc_date("claim_ts"))
            )
            matches.append_whole(
                _prepare_for_write(matched_df, "claim_hash", "report_hash"), label
            )
            records.append_whole(_prepare_for_write(new_df, RECORD_HASH), label)

    combined_df = _prepare_for_matching(claims, "claim").unionByName(
        _prepare_for_matching(report, "report")
    )
    return combined_df.writeStream.foreachBatch(match_batch)


def find_new_matches(
    records: DataFrame,
    tolerance_minutes: int,
    materialize: Materializer,
    lane_records: int = RECORDS_PER_SALT,
) -> DataFrame:
    """Return same-phone claim/report pairs within the tolerance where either record ``is_new``.

    The join key includes a time bucket (``slot``) twice as wide as the tolerance, and each claim is
    replicated to the two buckets it can match. Both sides of a skewed bucket are salted (the
    ``*_lane`` columns), and each pair of salts forms a separate join key.
    """
    tolerance_seconds = tolerance_minutes * 60
    is_claim = col("side") == "claim"
    seconds = unix_seconds(EVENT_TIME) - when(is_claim, tolerance_seconds).otherwise(0)
    bucket = floor(seconds / max(2 * tolerance_seconds, 1))
    bucketed_df = records.withColumn(
        "slot", explode(sequence(bucket, bucket + is_claim.cast("int")))
    )

    sides = ("claim", "report")
    salt_counts = bucketed_df.groupBy(*_SLOT_KEY).agg(
        *(
            ceil(count_if(col("side") == side) / lane_records).alias(side)
            for side in sides
        )
    )
    skewed_keys = materialize(salt_counts.where(greatest(*sides) > 1))

    def salt_side(side: str, other_side: str, total_alias: str) -> DataFrame:
        num_salts, num_other_salts = (
            greatest(name, lit(1)) for name in (side, other_side)
        )
        return (
            bucketed_df.where(col("side") == side)
            .join(skewed_keys, _SLOT_KEY, "left")
            .select(
                *_SLOT_KEY,
                pmod(xxhash64(RECORD_HASH), num_salts).alias(f"{side}_lane"),
                explode(sequence(lit(0), num_other_salts - 1)).alias(
                    f"{other_side}_lane"
                ),
                col(RECORD_HASH).alias(f"{side}_hash"),
                col(EVENT_TIME).alias(f"{side}_ts"),
                col("total").alias(total_alias),
                col("is_new").alias(f"{side}_is_new"),
            )
        )

    gap_seconds = F.abs(unix_seconds("claim_ts") - unix_seconds("report_ts"))
    value_columns = ("claim_ts", "report_ts", "claimed_total", "reported_total")
    return (
        salt_side("claim", "report", "claimed_total")
        .join(
            salt_side("report", "claim", "reported_total"),
            [*_SLOT_KEY, "claim_lane", "report_lane"],
        )
        .where(
            (gap_seconds <= tolerance_seconds)
            & (col("claim_is_new") | col("report_is_new"))
        )
        .select("claim_hash", "report_hash", PHONE, *value_columns)
    )


def _with_hash_bytes(records: DataFrame) -> DataFrame:
    return records.withColumn(RECORD_HASH, unhex(RECORD_HASH))


def _prepare_for_write(df: DataFrame, *hash_columns: str) -> DataFrame:
    return gathered(df, None, _MONTH).withColumns(
        {name: hash_to_hex(name) for name in hash_columns}
    )


def _prepare_for_matching(cleaned_df: DataFrame, side: str) -> DataFrame:
    valid_df = cleaned_df.where(is_valid_phone(PHONE) & col(EVENT_TIME).isNotNull())
    month = month_text(to_utc_date(EVENT_TIME)).alias(_MONTH)
    return valid_df.select(
        lit(side).alias("side"), RECORD_HASH, PHONE, EVENT_TIME, "total", month
    )
