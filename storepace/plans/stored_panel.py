"""The associate-day panel, stored once and kept current as sales lines post.

Beside the panel lie the daily sums of all lines by associate and store. A
refresh adds the lines posted since the last one to these sums and computes
only the months from the first changed day on; earlier months stay as they
are, and no line is ever read for its amounts twice. A changed day can alter
its own rows, the trailing history of later ones and, as a first sale, which
later rows exist, but nothing before it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storepace import config
from storepace.operators import features, sales
from storepace.operators.rolling import rolling_history
from storepace.plans import inputs
from storepace.session import ensure_checkpoint_dir, work_dir
from storepace.sources.tables import table_path
from storepace.streaming.versioned import MergedTable, MonthlyTable

OTHER_SOURCES = ("associate_goals", "secondary_sales", "schedules", "store_hours", "staff_roster")
KEYS = ("business_date", "store_id", "associate_id")
SUMS_SCHEMA = (
    "business_date date, store_id string, associate_id string, "
    "net_sales decimal(28,2), gross_sales decimal(28,2), n_sales bigint"
)
LOG_SCHEMA = (
    "entry bigint, edition string, refresh int, newest timestamp_ntz, lines bigint, others string, columns string"
)
# What the trailing history takes from a row.
HISTORY = (*KEYS, "gross_sales", "goal", "spgh", "goal_hours_corrected")


class PanelStore:
    """A stored panel under ``path``, with a log of its refreshes.

    The log's last entry says which versions count, so a refresh that failed
    halfway leaves the panel as it was and is simply run again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last_refresh(self) -> Row | None:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return log.orderBy(F.desc("entry")).first()

    def _panel(self, edition: str, columns: str) -> MonthlyTable:
        return MonthlyTable(f"{self.path}/{edition}/panel", columns, "business_date")

    def _sums(self, edition: str) -> MergedTable:
        return MergedTable(f"{self.path}/{edition}/sums", SUMS_SCHEMA, KEYS, "business_date")

    def rows(self, refresh: int | None = None) -> DataFrame:
        """The panel as it is now, or as an earlier refresh of this edition left it."""
        last = self.last_refresh()
        if last is None:
            raise ValueError(f"no panel is stored in {self.path}")
        panel = self._panel(last.edition, last.columns)
        return panel.current(self.spark, 1 + (last.refresh if refresh is None else refresh))

    def refresh(self, data_dir: str, until: dt.datetime | None = None) -> int:
        """Take in the lines posted since the last refresh (and before ``until``); return its number.

        Without new lines nothing is written. If another source table has
        changed, the whole panel is computed again from the saved sums. If
        lines taken in earlier are gone or have grown in number, a new
        edition is built from all lines.
        """
        posted = F.col("posted_at")
        lines = inputs.source(self.spark, data_dir, "txn_lines")
        if until is not None:
            lines = lines.filter(posted.isNull() | (posted < F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz")))
        last, others = self.last_refresh(), self._fingerprint(data_dir)
        is_new = F.lit(True) if last is None else posted > F.lit(last.newest)
        found = lines.agg(
            F.max(posted).alias("newest"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(is_new, 1)).alias("new"),
            F.min(F.when(is_new, F.col("business_date"))).alias("first_day"),
        ).first()
        if last is None or found.lines - found.new != last.lines:
            edition, number, lines, first_day = uuid.uuid4().hex[:12], 0, lines, None
        elif found.new or others != last.others:
            edition, number, lines = last.edition, last.refresh + 1, lines.filter(is_new)
            first_day = found.first_day if others == last.others else None
        else:
            return last.refresh
        self._sums(edition).merge_batch(sales.associate_day_sums(lines), number)
        rows = self._changed_rows(data_dir, edition, number, first_day)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        self._panel(edition, columns).replace_months(rows, number)
        entry = [(last.entry + 1 if last else 0, edition, number, found.newest, found.lines, others, columns)]
        self.spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return number

    def _changed_rows(self, data_dir: str, edition: str, number: int, first_day: dt.date | None) -> DataFrame:
        """Panel rows of all months from that of ``first_day`` on (of all months, if None)."""
        since = max(first_day, config.GOAL_START).replace(day=1) if first_day else config.GOAL_START
        ensure_checkpoint_dir(self.spark)
        sums = self._sums(edition).current(self.spark, number + 1)
        days = features.goal_days_with_sales(
            inputs.source(self.spark, data_dir, "associate_goals").filter(F.col("business_date") >= F.lit(since)),
            sums.filter("n_sales > 0").drop("n_sales"),
            inputs.source(self.spark, data_dir, "secondary_sales"),
            sales.first_sale(sums),
        )
        corrected = features.corrected_goal_hours(days, inputs.shift_rows(self.spark, data_dir)).checkpoint()
        rows = features.calendar_tenure_features(corrected)
        if since > config.GOAL_START:
            longest = dt.timedelta(weeks=max(config.ROLLING_WEEKS))
            in_reach = (F.col("business_date") >= F.lit(since - longest)) & (F.col("business_date") < F.lit(since))
            earlier = self.rows(number - 1).filter(in_reach).select(*HISTORY)
            rows = rows.unionByName(earlier, allowMissingColumns=True)
        rolled = rolling_history(rows).filter(F.col("business_date") >= F.lit(since))
        return rolled.join(inputs.store_attributes(self.spark, data_dir), "store_id", "left")

    def _fingerprint(self, data_dir: str) -> str:
        """Changes when a file of another source table does."""
        files = [
            self.spark.read.parquet(table_path(data_dir, name)).select(
                "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
            )
            for name in OTHER_SOURCES
        ]
        # One row per file.
        seen = sorted(map(str, reduce(DataFrame.union, files).distinct().collect()))
        return hashlib.sha256("\n".join(seen).encode()).hexdigest()


def panel_store(spark: SparkSession, data_dir: str, path: str | None = None) -> PanelStore:
    """The store of a source folder's panel, brought up to date.

    By default it lies in the shared work folder, where later sessions find it.
    """
    key = hashlib.sha256(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    store = PanelStore(spark, path or work_dir(spark, "panels", key))
    store.refresh(data_dir)
    return store


_CURRENT: dict[tuple[str, str], DataFrame] = {}


def stored_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel, brought up to date when a session first asks for it."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    if key not in _CURRENT:
        _CURRENT[key] = panel_store(spark, data_dir).rows()
    return _CURRENT[key]


RESTATED_COLUMNS = (
    "store_id",
    "business_date",
    "associate_id",
    "gross_sales",
    "goal_hours_corrected",
    "spgh",
    *(f"spgh_{w}w_smooth" for w in sorted(config.ROLLING_WEEKS)),
)


def refresh_associate_panel(
    spark: SparkSession,
    data_dir: str,
    cut: dt.datetime = dt.datetime(2026, 2, 1),
    path: str | None = None,
) -> DataFrame:
    """Build the panel from the lines posted before ``cut``, then take in the rest.

    Returns the refreshed panel; ``restated`` marks rows whose associate day
    was missing before or had other gross sales. A given ``path`` must not
    hold a panel yet; by default each run has its own.
    """
    store = PanelStore(spark, path or work_dir(spark, "panels", uuid.uuid4().hex[:12]))
    built = store.refresh(data_dir, until=cut)
    store.refresh(data_dir)
    before = store.rows(built)
    known = before.groupBy(*KEYS).agg(F.max("gross_sales").alias("_gross_before"))
    restated = ~F.coalesce(F.col("_gross_before") == F.col("gross_sales"), F.lit(False))
    return store.rows().join(known, list(KEYS), "left").select(*RESTATED_COLUMNS, restated.alias("restated"))
