"""Monthly report deliveries. Each delivery is a full snapshot of its period."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, lag, lead

from dealerlake.columns import INGESTED_AT, LOAD_ID, PERIOD, SOURCE_FILE
from dealerlake.operators.places import with_row_position
from dealerlake.operators.ranking import keep_first, keep_latest
from dealerlake.periods import validate_period
from dealerlake.sources.inputs import read_input, with_audit_names

LOAD_COLUMNS = (LOAD_ID, INGESTED_AT, SOURCE_FILE, PERIOD)
ARRIVAL_ORDER = (INGESTED_AT, LOAD_ID)
PREVIOUS_LOAD = "_previous_load_id"
NEXT_LOAD = "_next_load_id"

# Maximum number of loads for which to use a pushed-down IN filter and a broadcast join.
MAX_LISTED_LOADS = 2000


def get_latest_loads(loads: DataFrame) -> DataFrame:
    """Return the most recently ingested load for each period."""
    return keep_latest(loads, [PERIOD], ARRIVAL_ORDER)


@dataclass(frozen=True)
class Deliveries:
    """A load log and its data rows, linked by ``_load_id``.

    Filter methods apply only to ``loads``. ``lines`` is not filtered until ``rows`` joins the two.
    """

    loads: DataFrame
    lines: DataFrame

    def where(self, condition: Column) -> "Deliveries":
        return replace(self, loads=self.loads.where(condition))

    def of_period(self, period: str | None) -> "Deliveries":
        """Filter loads to one period, or keep all of them if ``period`` is ``None``."""
        return self.between(period, period)

    def between(self, start_period: str | None, end_period: str | None) -> "Deliveries":
        """Filter loads to an inclusive period range. ``None`` leaves that side unbounded."""
        filtered = self
        if start_period is not None:
            filtered = filtered.where(col(PERIOD) >= validate_period(start_period))
        if end_period is not None:
            filtered = filtered.where(col(PERIOD) <= validate_period(end_period))
        return filtered

    def received_by(self, as_of: datetime) -> "Deliveries":
        """Keep loads ingested at or before ``as_of``."""
        return self.where(col(INGESTED_AT) <= as_of)

    def newest(self) -> "Deliveries":
        """Keep the latest load for each period."""
        return replace(self, loads=get_latest_loads(self.loads))

    def oldest(self) -> "Deliveries":
        """Keep the earliest load for each period."""
        return replace(self, loads=keep_first(self.loads, [PERIOD], ARRIVAL_ORDER))

    def with_neighbours(self) -> "Deliveries":
        """Add the previous and next load IDs within each period."""
        arrival_window = Window.partitionBy(PERIOD).orderBy(*ARRIVAL_ORDER)
        adjacent_load_ids = {
            PREVIOUS_LOAD: lag(LOAD_ID).over(arrival_window),
            NEXT_LOAD: lead(LOAD_ID).over(arrival_window),
        }
        return replace(self, loads=self.loads.withColumns(adjacent_load_ids))

    def with_places(self) -> "Deliveries":
        """Add each row's position in its file, so rows can be selected without shuffling them."""
        return replace(self, lines=with_row_position(self.lines))

    def in_force(self) -> dict[str, int]:
        """Return a mapping from period to its latest load ID."""
        return dict(self.newest().loads.select(PERIOD, LOAD_ID).collect())

    def rows(self, max_listed: int = MAX_LISTED_LOADS) -> DataFrame:
        """Return the data rows of the selected loads, joined to their load metadata.

        For up to ``max_listed`` loads, the IDs are pushed down to the scan to skip unrelated files
        and row groups, and the metadata is broadcast. Larger selections use a regular join.
        """
        arrow_loads = self.loads.limit(max_listed + 1).toArrow()
        if arrow_loads.num_rows > max_listed:
            return self.lines.join(self.loads, LOAD_ID)
        loads = self.loads.sparkSession.createDataFrame(arrow_loads, self.loads.schema)
        lines = self.lines.where(col(LOAD_ID).isin(arrow_loads[LOAD_ID].to_pylist()))
        return lines.join(broadcast(loads), LOAD_ID)


def read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Read all monthly report deliveries from ``data_dir``."""
    return Deliveries(
        loads=with_audit_names(read_input(spark, data_dir, "report_loads")),
        lines=with_audit_names(read_input(spark, data_dir, "report_rows")),
    )
