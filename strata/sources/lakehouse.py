"""The layered table store: Bronze, Silver, rejected rows, Gold and the load history.

All tables are partitioned Parquet under one root folder:

* ``bronze/pipeline_year=Y/pipeline_month=M/<delivery>`` - every delivery of a load
  period in a folder of its own, with the column names and types of its file.
  Deliveries are never changed or removed, so Bronze can be read as of any version.
* ``silver/pickup_year=Y/pickup_month=M/written=W`` - cleaned trips by pickup period.
  Every write goes to new folders, and ``silver_writes`` tells which ones count, so a
  period changes at once and readers keep the files they began with.
* ``rejected/pipeline_year=Y/pipeline_month=M`` - rows failing a rule, with the reason.
* ``gold/<scope>/<table>`` - reporting tables; scope ``all`` or one pickup period.
* ``load_history`` - one row per completed Bronze write.  It tells which
  deliveries Bronze consists of after each version, so Bronze is never
  discovered by listing files, and a load that was stopped leaves no trace.
* ``layer_log`` - the Bronze version that Silver reflects, and what has changed
  in Silver since each later layer followed, so that every run finishes what
  the runs before it left undone.
* ``silver_schema`` - the columns of Silver, extra source columns included.

Writes to the rejected rows and to Gold replace whole partitions through Spark's
overwrite modes.  Plain Parquet has no atomic commit: a reader running during such a
write can see a partial partition, and only one writer may work on a root at a
time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.trips import (
    BRONZE_TYPES,
    LINEAGE_COLUMNS,
    LOAD_PERIOD,
    PICKUP_PERIOD,
    SILVER_COLUMNS,
    SILVER_TYPES,
    TRIP_COLUMNS,
)
from strata.operators.cleaning import REASON, may_be_valid
from strata.operators.reporting import MEASURES_SCHEMA
from strata.operators.standardize import standardize, to_bronze_types

HISTORY_SCHEMA = (
    "version bigint, written_at timestamp, operation string, pipeline_year int, pipeline_month int, "
    "rows_written bigint, source_file string, source_path string, stored_schema string, folder string, "
    "restores bigint, fare_nulls bigint, pickup_nulls bigint, pickups array<struct<year:int,month:int>>"
)
LAYER_LOG_SCHEMA = "step bigint, layer string, version bigint, pickups array<struct<year:int,month:int>>"
SILVER_WRITES_SCHEMA = (
    "step bigint, written string, replaced array<struct<year:int,month:int>>, held array<struct<year:int,month:int>>"
)
SILVER_LOG_SCHEMA = "step bigint, stored_schema string"
LINEAGE_SCHEMA = "ingested_at timestamp, source_file string, pipeline_year int, pipeline_month int"
REJECTED_COLUMNS = TRIP_COLUMNS + LOAD_PERIOD + (REASON,)
REJECTED_SCHEMA = ", ".join(f"{c} {SILVER_TYPES.get(c, 'string' if c == REASON else 'int')}" for c in REJECTED_COLUMNS)

Period = tuple[int, int]

# Files that a task may fill side by side; beyond that, Spark sorts the rest of its rows.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MONTHS_AT_ONCE = 4

# How much of stored trips a task reads, and the size of the row groups that allow it.
READ_AT_ONCE = "spark.sql.files.maxPartitionBytes"
STRETCH_BYTES = 16 * 1024 * 1024


def _month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def _wall_clock(moment: dt.datetime) -> F.Column:
    # From text, so the literal does not depend on the time zone of the Python process.
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


class Lakehouse:
    """Bronze, Silver, Gold and their audit tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Plans over stored tables, reused until this object writes the table again.
        # One writer per root is assumed, so nothing else can change them meanwhile.
        self._history: list | None = None
        self._silver_read: DataFrame | None = None
        self._layer_log: list | None = None

    def reopen(self) -> None:
        """Forget what was read of the tables; another job may have written them since."""
        self._history = self._silver_read = self._layer_log = None

    # Paths -----------------------------------------------------------------

    def path(self, *parts: str) -> str:
        return "/".join((self.root,) + parts)

    @property
    def bronze_path(self) -> str:
        return self.path("bronze")

    @property
    def silver_path(self) -> str:
        return self.path("silver")

    @property
    def rejected_path(self) -> str:
        return self.path("rejected")

    @property
    def history_path(self) -> str:
        return self.path("load_history")

    def gold_path(self, name: str, scope: str = "all") -> str:
        return self.path("gold", scope, name)

    def _read(self, path: str, schema: StructType | str | None = None) -> DataFrame | None:
        try:
            return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc.getCondition()) or "Path does not exist" in str(exc):
                return None
            raise

    # Load history ------------------------------------------------------------

    def history(self) -> DataFrame:
        """Every completed Bronze write, in version order."""
        # An empty history is created once; "ignore" leaves an existing one alone.
        self.spark.createDataFrame([], HISTORY_SCHEMA).write.mode("ignore").parquet(self.history_path)
        return self.spark.read.parquet(self.history_path).orderBy("version")

    def _history_rows(self) -> list:
        # One row per write: bounded by the number of loads, not by the data.
        if self._history is None:
            self._history = self.history().collect()
        return self._history

    def record_write(self, operation: str, period: Period | None, written: dict) -> int:
        """Append one history row and return its version; versions count up from 0 in write order.

        ``written`` describes the delivery (see ``write_bronze``) or names the
        version that is restored.
        """
        version = len(self._history_rows())
        year, month = period or (None, None)
        row = {"version": version, "operation": operation, "pipeline_year": year, "pipeline_month": month, **written}
        names = [part.split()[0] for part in HISTORY_SCHEMA.split(", ")]
        entry = self.spark.createDataFrame([tuple(row.get(name) for name in names)], HISTORY_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.history_path)
        self._history = self._history + entry.collect()
        return version

    def _states(self) -> list[dict[Period, tuple]]:
        """After each version, the deliveries (history rows) that every load period consists of."""
        states: list[dict[Period, tuple]] = []
        for row in self._history_rows():
            held = states[-1] if states else {}
            period = (row.pipeline_year, row.pipeline_month)
            if row.restores is not None:
                held = states[row.restores]
            elif row.operation == "APPEND":
                held = {**held, period: held.get(period, ()) + (row,)}
            else:
                held = {**held, period: (row,)}
            states.append(held)
        return states

    def deliveries(self, version: int | None = None) -> dict[Period, tuple]:
        """The deliveries of each load period, now or as of an earlier version of the load history."""
        states = self._states()
        if version is None:
            return states[-1] if states else {}
        if not 0 <= version < len(states):
            raise ValueError(f"the load history has no version {version}; it has {len(states)} versions from 0 up")
        return states[version]

    def bronze_periods(self) -> list[Period]:
        """Load periods that Bronze holds, oldest first."""
        return sorted(self.deliveries())

    def restore_bronze(self, version: int) -> int:
        """Make Bronze what it was after ``version``, as a new version; no delivery is lost."""
        self.deliveries(version)
        written = {"written_at": dt.datetime.now(dt.timezone.utc), "rows_written": 0, "restores": version}
        return self.record_write("RESTORE", None, written)

    # What later layers reflect ---------------------------------------------------

    def _layer_rows(self) -> list:
        # A row per load and layer: bounded by the number of jobs, not by the data.
        if self._layer_log is None:
            log = self._read(self.path("layer_log"))
            self._layer_log = log.orderBy("step").collect() if log else []
        return self._layer_log

    def mark(self, layer: str, version: int | None, pickups: set[Period] | None = None) -> None:
        """Record that a layer follows ``version`` of Bronze; None before a rebuild that may be stopped.

        ``pickups`` are the pickup periods that changed, if not all of them.
        """
        row = (len(self._layer_rows()), layer, version, None if pickups is None else sorted(pickups))
        entry = self.spark.createDataFrame([row], LAYER_LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.path("layer_log"))
        self._layer_log = self._layer_rows() + entry.collect()

    def version(self) -> int:
        """The latest version of Bronze, -1 before the first load."""
        return len(self._history_rows()) - 1

    def reflected(self, layer: str = "silver") -> int | None:
        """The version of Bronze that a layer follows; None if it must be built anew."""
        return next((r.version for r in reversed(self._layer_rows()) if r.layer == layer), None)

    def waiting(self) -> tuple[set[Period], set[Period]]:
        """Load periods, and the pickup periods they reach, that have changed since Silver followed.

        Every version since then counts, so work that was stopped and then
        overtaken by another load is not forgotten.
        """
        done = self.reflected()
        states = [{}] + self._states()
        loads, pickups = set(), set()
        for before, after in zip(states[(-1 if done is None else done) + 1 :], states[(-1 if done is None else done) + 2 :]):
            for period in before.keys() | after.keys():
                old, new = before.get(period, ()), after.get(period, ())
                if old != new:
                    loads.add(period)
                    differing = [d for d in (*old, *new) if (d in old) != (d in new)]
                    pickups |= {tuple(p) for d in differing for p in d.pickups}
        return loads, pickups

    def silver_changes(self, layer: str) -> set[Period] | None:
        """Pickup periods that changed in Silver since ``layer`` followed it; None if it must be built anew."""
        if self.reflected(layer) is None:
            return None
        log = self._layer_rows()
        last = max(i for i, r in enumerate(log) if r.layer == layer)
        later = [r.pickups for r in log[last + 1 :] if r.layer == "silver"]
        return None if None in later else {tuple(p) for pickups in later for p in pickups}

    # Bronze ------------------------------------------------------------------

    def write_bronze(self, df: DataFrame, period: Period, source_file: str, append: bool = False) -> dict:
        """Write a file's rows, with the four lineage columns, as a new delivery of a load period.

        Nothing reads the delivery before ``record_write`` lists it.  Returns
        what the load history keeps of it: rows, schema, folder, the NULLs that
        quality checks ask for, and the pickup periods its usable rows reach.
        """
        ingested_at = dt.datetime.now(dt.timezone.utc)
        stamped = stamp_lineage(df, period, source_file, ingested_at).drop(*LOAD_PERIOD)
        held = self.deliveries().get(tuple(period))
        if append and held:
            layout = lambda schema: [(f.name, f.dataType) for f in schema]
            stored = StructType.fromJson(json.loads(held[-1].stored_schema))
            if layout(stored) != layout(stamped.schema):
                raise ValueError(
                    f"cannot append {source_file} to Bronze period {period}: its columns or types differ "
                    f"from the stored ones ({stored.simpleString()} vs {stamped.schema.simpleString()})"
                )
        folder = "/".join(
            ["bronze", f"pipeline_year={period[0]}", f"pipeline_month={period[1]}", f"delivery-{uuid.uuid4().hex[:12]}"]
        )
        pickup = F.col("tpep_pickup_datetime")
        month = F.struct(F.year(pickup).alias("year"), F.month(pickup).alias("month"))
        missing = lambda name: F.count_if(F.col(name).try_cast(BRONZE_TYPES[name]).isNull())
        observed = Observation()
        stamped.observe(
            observed,
            F.count(F.lit(1)).alias("rows"),
            missing("fare_amount").alias("fare_nulls"),
            missing("tpep_pickup_datetime").alias("pickup_nulls"),
            F.collect_set(F.when(may_be_valid(), month)).alias("pickups"),
        ).write.option("parquet.block.size", STRETCH_BYTES).parquet(self.path(folder))
        seen = observed.get
        return {
            "written_at": ingested_at,
            "rows_written": int(seen["rows"]),
            "source_file": source_file,
            "stored_schema": stamped.schema.json(),
            "folder": folder,
            "fare_nulls": int(seen["fare_nulls"]),
            "pickup_nulls": int(seen["pickup_nulls"]),
            "pickups": sorted((r[0], r[1]) for r in seen["pickups"]),
        }

    def read_bronze_period(self, period: Period) -> DataFrame:
        """One load period as stored: the file's own columns and types plus lineage."""
        return self.bronze_scans([tuple(period)])[0]

    def bronze_scans(
        self, periods: list[Period], version: int | None = None, reaching: list[Period] | None = None
    ) -> list[DataFrame]:
        """Scans of Bronze periods, one per distinct stored schema, now or as of an earlier version.

        Deliveries of the same layout are read together in one scan, with the
        schema recorded in the load history, so no footer is opened to infer it
        and the plan does not grow with the number of months.  With
        ``reaching``, deliveries without a usable trip in these pickup periods
        are not opened.
        """
        held = self.deliveries(version)
        groups: dict[str, list[str]] = {}
        for delivery in (d for p in periods for d in held[tuple(p)]):
            if reaching is None or {tuple(p) for p in delivery.pickups} & set(reaching):
                groups.setdefault(delivery.stored_schema, []).append(self.path(delivery.folder))
        reader = self.spark.read.option("basePath", self.bronze_path)
        return [reader.schema(StructType.fromJson(json.loads(s))).parquet(*paths) for s, paths in groups.items()]

    def _periods(self, period: Period | None, version: int | None = None) -> list[Period]:
        return sorted(p for p in self.deliveries(version) if period is None or p == tuple(period))

    def bronze(self, period: Period | None = None, version: int | None = None) -> DataFrame:
        """Bronze as one table: the 18 required columns in one type each, plus lineage.

        ``version`` reads it as it stood after that write.  Deliveries are
        converted after reading, so files of different column types can be
        stacked.
        """
        scans = self.bronze_scans(self._periods(period, version), version)
        parts = [to_bronze_types(df, LINEAGE_COLUMNS) for df in scans]
        if not parts:
            schema = ", ".join(f"{c} {t}" for c, t in BRONZE_TYPES.items())
            return self.spark.createDataFrame([], f"{schema}, {LINEAGE_SCHEMA}")
        return reduce(lambda a, b: a.unionByName(b), parts)

    def bronze_measures(self, columns: tuple[str, ...]) -> DataFrame:
        """Numeric Bronze columns as doubles, fractions and NaN included, with pickup time and load period."""
        parts = [
            df.select(*[F.col(c).try_cast("double").alias(c) for c in columns], "tpep_pickup_datetime", *LOAD_PERIOD)
            for df in self.bronze_scans(self.bronze_periods())
        ]
        if not parts:
            return self.bronze().select(*columns, "tpep_pickup_datetime", *LOAD_PERIOD)
        return reduce(DataFrame.unionByName, parts)

    def bronze_for_cleaning(
        self, period: Period | None = None, pickup_periods: list[Period] | None = None
    ) -> DataFrame:
        """Standardised Bronze rows with lineage and extra source columns.

        With ``pickup_periods``, only rows picked up in those months are read,
        from the deliveries with a usable trip in them; the bounds on the raw
        pickup column reach the Parquet scan, so row groups of other months are
        skipped.
        """
        parts = []
        for raw in self.bronze_scans(self._periods(period), reaching=pickup_periods):
            if pickup_periods:
                pickup = F.col("tpep_pickup_datetime")
                bounds = [_month_bounds(y, m) for y, m in pickup_periods]
                in_range = reduce(
                    lambda a, b: a | b,
                    [(pickup >= _wall_clock(lo)) & (pickup < _wall_clock(hi)) for lo, hi in bounds],
                )
                raw = raw.where(in_range)
            parts.append(standardize(raw))
        if not parts:
            schema = ", ".join(f"{c} {t}" for c, t in SILVER_TYPES.items())
            return self.spark.createDataFrame([], f"{schema}, {LINEAGE_SCHEMA}")
        df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        if pickup_periods:
            df = df.where(
                (F.year("tpep_pickup_datetime") * 12 + F.month("tpep_pickup_datetime")).isin(
                    [y * 12 + m for y, m in pickup_periods]
                )
            )
        return df

    # Silver ------------------------------------------------------------------

    def _replace(
        self, df: DataFrame, path: str, by: tuple[str, ...], periods: list[Period] | None
    ) -> int:
        """Write ``df`` partitioned by the period columns ``by``; returns rows written.

        Without ``periods`` the whole table is replaced.  With them, only
        those periods are replaced, and a listed period that receives no rows
        is emptied, since dynamic overwrite leaves a period without rows alone.
        """
        observed = Observation()
        seen = df.observe(
            observed, F.count(F.lit(1)).alias("rows"), F.collect_set(F.struct(*by)).alias("periods")
        )
        mode = "static" if periods is None else "dynamic"
        seen.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*by).parquet(path)
        written = {(r[0], r[1]) for r in observed.get["periods"]}
        for y, m in periods or []:
            if (y, m) not in written:
                seen.drop(*by).limit(0).write.mode("overwrite").parquet(f"{path}/{by[0]}={y}/{by[1]}={m}")
        return int(observed.get["rows"])

    def write_silver(self, df: DataFrame, pickup_periods: list[Period] | None = None) -> int:
        """Write Silver by pickup period, all of it or only ``pickup_periods``; returns rows written.

        ``df`` comes from ``gathered_by_month``, so that a month fills few files.
        """
        ordered = order_silver(df)
        self._record_silver_schema(ordered.schema, keep_extras=pickup_periods is not None)
        return self.switch_silver(ordered, pickup_periods)

    def switch_silver(self, df: DataFrame, pickup_periods: list[Period] | None = None) -> int:
        """Write rows to new folders as they are dealt to tasks, then let them replace the periods' old ones.

        A stop before the last step changes nothing for readers.  A replaced
        period without new rows disappears.
        """
        written = f"w{uuid.uuid4().hex[:12]}"
        observed = Observation()
        rows = df.observe(
            observed, F.count(F.lit(1)).alias("rows"), F.collect_set(F.struct(*PICKUP_PERIOD)).alias("periods")
        ).withColumn("written", F.lit(written))
        with open_months(self.spark), short_reads(self.spark):
            rows.write.mode("append").partitionBy(*PICKUP_PERIOD, "written").parquet(self.silver_path)
        log = self._read(self.path("silver_writes"))
        held = sorted((r[0], r[1]) for r in observed.get["periods"])
        row = (log.count() if log else 0, written, pickup_periods, held)
        entry = self.spark.createDataFrame([row], SILVER_WRITES_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.path("silver_writes"))
        self._silver_read = None
        return int(observed.get["rows"])

    def _silver_folders(self) -> tuple[list[str], list[str]]:
        """Folders that Silver consists of, and those that later writes have replaced."""
        log = self._read(self.path("silver_writes"))
        if log is None:
            raise FileNotFoundError(f"no Silver table at {self.silver_path}")
        current: dict[Period, str] = {}
        every = []
        # One row per write: bounded by the number of jobs, not by the data.
        for row in log.orderBy("step").collect():
            gone = current.keys() if row.replaced is None else {tuple(p) for p in row.replaced}
            current = {p: folder for p, folder in current.items() if p not in gone}
            for year, month in row.held:
                current[(year, month)] = f"{self.silver_path}/pickup_year={year}/pickup_month={month}/written={row.written}"
                every.append(current[(year, month)])
        return list(current.values()), sorted(set(every) - set(current.values()))

    def replaced_silver_folders(self) -> list[str]:
        """Folders no new read opens; a retention job may delete them once older reads have ended."""
        return self._silver_folders()[1]

    def _silver_schema(self) -> StructType | None:
        log = self._read(self.path("silver_schema"))
        row = log.orderBy(F.desc("step")).first() if log else None
        return StructType.fromJson(json.loads(row.stored_schema)) if row else None

    def _record_silver_schema(self, schema: StructType, keep_extras: bool) -> None:
        """Store Silver's columns before a write; a partial write keeps the extra columns of other months."""
        known = self._silver_schema()
        if keep_extras and known:
            # Files may spell an extra column in another case; it is the same column.
            names = {name.lower() for name in schema.names}
            schema = StructType(schema.fields + [f for f in known if f.name.lower() not in names])
        if known != schema:
            log = self._read(self.path("silver_schema"))
            entry = self.spark.createDataFrame([(log.count() if log else 0, schema.json())], SILVER_LOG_SCHEMA)
            entry.coalesce(1).write.mode("append").parquet(self.path("silver_schema"))

    def silver_scan(self) -> DataFrame:
        """Silver as stored, with the folder of each write in ``written``."""
        if self._silver_read is None:
            folders, schema = self._silver_folders()[0], self._silver_schema()
            if folders:
                reader = self.spark.read.option("basePath", self.silver_path).schema(schema)
                self._silver_read = reader.parquet(*folders)
            else:
                self._silver_read = self.spark.createDataFrame([], schema).withColumn("written", F.lit(""))
        return self._silver_read

    def silver(self, period: Period | None = None) -> DataFrame:
        """Silver rows, all pickup periods or one (read by partition pruning)."""
        df = self.silver_scan()
        if period is not None:
            df = df.where((F.col("pickup_year") == period[0]) & (F.col("pickup_month") == period[1]))
        return order_silver(df.drop("written"))

    def gold_input(self, period: Period | None = None) -> DataFrame:
        """Silver rows of one pickup period or all, fare outliers (and NULL flags) excluded."""
        return self.silver(period).where(F.col("is_outlier") == F.lit(False))

    # Rejected rows -----------------------------------------------------------

    def write_rejected(self, df: DataFrame, load_periods: list[Period] | None = None) -> None:
        """Write rejected rows by load period; replaces all of them, or only ``load_periods``."""
        self._replace(df.select(*REJECTED_COLUMNS), self.rejected_path, LOAD_PERIOD, load_periods)

    def rejected(self) -> DataFrame:
        df = self._read(self.rejected_path, REJECTED_SCHEMA)
        if df is None:
            raise FileNotFoundError(f"no rejected-rows table at {self.rejected_path}")
        return df.select(*REJECTED_COLUMNS)

    # Checks ------------------------------------------------------------------

    @property
    def check_counts_path(self) -> str:
        return self.path("checks", "silver")

    def write_check_counts(self, df: DataFrame, pickup_periods: list[Period] | None = None) -> None:
        """Store what the quality checks count in Silver, by pickup period."""
        self._replace(df, self.check_counts_path, PICKUP_PERIOD, pickup_periods)

    def check_counts(self, schema: StructType) -> DataFrame:
        """The stored counts of all pickup periods."""
        return self._read(self.check_counts_path, schema)

    # Gold --------------------------------------------------------------------

    def write_gold(self, name: str, df: DataFrame, scope: str = "all", order: list | None = None) -> int:
        """Replace one reporting table and its schema; returns rows written.

        Reporting tables are small aggregates (bounded by days, hour slots and
        zone pairs), so each is written as one file, sorted by ``order``.
        """
        observed = Observation()
        one_file = df.observe(observed, F.count(F.lit(1)).alias("rows")).coalesce(1)
        if order:
            one_file = one_file.sortWithinPartitions(*order)
        one_file.write.mode("overwrite").parquet(self.gold_path(name, scope))
        return int(observed.get["rows"])

    @property
    def measures_path(self) -> str:
        return self.path("gold", "_measures")

    def write_measures(self, df: DataFrame, pickup_periods: list[Period] | None = None) -> int:
        """Store the partial sums behind the reporting tables, by pickup period."""
        return self._replace(df, self.measures_path, PICKUP_PERIOD, pickup_periods)

    def measures(self, period: Period | None = None) -> DataFrame | None:
        """Stored partial sums of all pickup periods or one; None before the first build."""
        df = self._read(self.measures_path, MEASURES_SCHEMA)
        if df is not None and period is not None:
            df = df.where((F.col("pickup_year") == period[0]) & (F.col("pickup_month") == period[1]))
        return df

    def gold(self, name: str, scope: str = "all") -> DataFrame | None:
        """A published reporting table, or None when it was never built."""
        return self._read(self.gold_path(name, scope))


def stamp_lineage(df: DataFrame, period: Period, source_file: str, ingested_at: dt.datetime) -> DataFrame:
    """Add the four lineage columns a Bronze row carries: load time, file and load period."""
    return df.withColumns(
        {
            "ingested_at": F.lit(ingested_at),
            "source_file": F.lit(source_file),
            "pipeline_year": F.lit(period[0]).cast("int"),
            "pipeline_month": F.lit(period[1]).cast("int"),
        }
    )


@contextmanager
def open_months(spark: SparkSession) -> Iterator[None]:
    """Let a task write a few months side by side, instead of sorting all its rows by month first.

    Sorted, a task holds its rows in memory or on disk before it writes the first one.
    """
    with _set(spark, OPEN_FILES, MONTHS_AT_ONCE):
        yield


@contextmanager
def short_reads(spark: SparkSession) -> Iterator[None]:
    """Let tasks read trips in short stretches.

    Duplicates are first sought among the trips that a task reads, which it
    sorts for that.  In memory they take over ten times their stored size, so
    longer stretches would be sorted on disk.
    """
    with _set(spark, READ_AT_ONCE, STRETCH_BYTES):
        yield


@contextmanager
def _set(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def gathered_by_month(trips: DataFrame) -> DataFrame:
    """Bring trips of one pickup month together in few tasks; large months are split by size."""
    pickup = F.col("tpep_pickup_datetime")
    dated = trips.withColumns(dict(zip(PICKUP_PERIOD, (F.year(pickup), F.month(pickup)))))
    return dated.hint("rebalance", *[F.col(c) for c in PICKUP_PERIOD])


def order_silver(df: DataFrame) -> DataFrame:
    """Silver columns in published order, extra source columns last."""
    extras = [c for c in df.columns if c not in SILVER_COLUMNS]
    return df.select(*SILVER_COLUMNS, *extras)

