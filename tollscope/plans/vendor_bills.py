"""Monthly vendor statements, stored with the underlying unpaid trips as evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.functions.trips import is_surcharge_unpaid
from tollscope.operators.settlement import (
    get_billable_trips,
    get_latest_trips,
    build_monthly_statements,
)
from tollscope.runtime import checkpoint
from tollscope.schemas import TRIP_SCHEMA, to_ddl
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.storage import StoragePath

EVIDENCE_SCHEMA = {"taxi_type": "string"} | TRIP_SCHEMA | {"pickup_month": "date"}
EVIDENCE_PARTITION_COLUMNS = ("vendor_id", "pickup_month")
ISSUED_MARKER = "_ISSUED"


class VendorBills:
    """Versioned billing output. Each run recomputes the full period into a new ``issue=<number>`` directory.

    Reads use the latest complete version, so statements and evidence are updated atomically and a
    reissued file cannot cause a trip to be billed twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = StoragePath(spark, path)

    def issue(self, data: DataFolder, settings: Settings = DEFAULT_SETTINGS) -> None:
        trips_df = (
            get_latest_trips(data.trips, data.reissues)
            if data.has_reissues
            else data.trips
        )
        billable_df = checkpoint(get_billable_trips(trips_df, data.toll_zone, settings))
        issue_dir = self.path.next_numbered("issue")
        build_monthly_statements(billable_df, settings).write.parquet(
            str(issue_dir / "statements")
        )
        unpaid_df = billable_df.filter(is_surcharge_unpaid()).hint(
            "rebalance", *EVIDENCE_PARTITION_COLUMNS
        )
        unpaid_df.write.partitionBy(*EVIDENCE_PARTITION_COLUMNS).parquet(
            str(issue_dir / "evidence")
        )
        (issue_dir / ISSUED_MARKER).create_atomically("")

    def statements(self) -> DataFrame:
        return self.spark.read.parquet(self._current("statements"))

    def evidence(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(EVIDENCE_SCHEMA)).parquet(
            self._current("evidence")
        )

    def _current(self, table_name: str) -> str:
        marker_path = self.path.last(f"issue=*/{ISSUED_MARKER}")
        if marker_path is None:
            raise FileNotFoundError(f"No bills have been issued in {self.path}")
        return str(marker_path.parent / table_name)
