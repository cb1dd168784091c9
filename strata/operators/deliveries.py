"""Compare deliveries of monthly files: drift of values, content held against content offered, corrections."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from strata.functions.trips import LINEAGE_COLUMNS, LOAD_PERIOD, TRIP_COLUMNS
from strata.operators.profiling import changed_rows

Period = tuple[int, int]
DRIFT_COLUMNS = tuple(c for c in TRIP_COLUMNS if not c.endswith("_datetime"))
WHOLE_NUMBERS = 1e15


# Drift ---------------------------------------------------------------------------


def drift(trips: DataFrame, periods: list[Period], columns: tuple[str, ...] = DRIFT_COLUMNS) -> DataFrame:
    """How far each column's values moved from one load period to the next.

    ``shift`` is the largest difference, over all values v, between the shares
    of the two periods' values at or below v.  Values are counted first.  Their
    running sums are taken within ranges of values, next to running sums of
    the ranges, so no column is summed up in one task.
    """
    rows = ", ".join(
        "named_struct('column_name', '{0}', 'number', {1}, 'word', {2})".format(
            c, *(("double(null)", c) if trips.schema[c].dataType.typeName() == "string" else (f"double({c})", "string(null)"))
        )
        for c in columns
    )
    counted = trips.select(*LOAD_PERIOD, F.expr(f"inline(array({rows}))"))
    counted = counted.groupBy(*LOAD_PERIOD, "column_name", "number", "word").agg(F.count("*").alias("n"))

    # Each period is the later one of a pair and the earlier one of the next.
    ordered = sorted(periods)
    roles = [(*p, *p, 0, 1) for p in ordered[1:]] + [(*p, *later, 1, 0) for p, later in zip(ordered, ordered[1:])]
    pairs = trips.sparkSession.createDataFrame(
        roles, "pipeline_year int, pipeline_month int, year int, month int, earlier int, later int"
    )
    key = ["year", "month", "column_name"]
    number = F.col("number")
    whole = F.when(F.isnan(number) | (F.abs(number) > WHOLE_NUMBERS), number).otherwise(F.floor(number).cast("double"))
    values = (
        counted.join(F.broadcast(pairs), list(LOAD_PERIOD))
        .groupBy(*key, "number", "word")
        .agg(F.sum(F.col("n") * F.col("earlier")).alias("before"), F.sum(F.col("n") * F.col("later")).alias("after"))
        .withColumns({"low": whole, "letter": F.left("word", F.lit(1)), "null": number.isNull() & F.col("word").isNull()})
    )
    ranges = values.groupBy(*key, "low", "letter", "null").agg(
        F.sum("before").alias("range_before"), F.sum("after").alias("range_after")
    )
    column = Window.partitionBy(*key)
    filled = lambda c: F.when(~F.col("null"), F.col(c))
    earlier = column.orderBy("null", "low", "letter").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        *key, "low", "letter", "null",
        *[F.coalesce(F.sum(f"range_{c}").over(earlier), F.lit(0)).alias(f"below_{c}") for c in ("before", "after")],
        *[F.sum(f"range_{c}").over(column).alias(f"rows_{c}") for c in ("before", "after")],
        *[F.sum(filled(f"range_{c}")).over(column).alias(f"filled_{c}") for c in ("before", "after")],
    )
    same = [values[c].eqNullSafe(ranges[c]) for c in (*key, "low", "letter", "null")]
    inside = Window.partitionBy(*[values[c] for c in (*key, "low", "letter", "null")]).orderBy("number", "word")
    share = lambda c: (F.col(f"below_{c}") + F.sum(c).over(inside)) / F.nullif(F.col(f"filled_{c}"), F.lit(0))
    distance = F.when(~values["null"], F.abs(share("after") - share("before")))
    missing = lambda c: (F.first(f"rows_{c}") - F.coalesce(F.first(f"filled_{c}"), F.lit(0))) / F.first(f"rows_{c}")
    return (
        values.join(ranges, reduce(lambda a, b: a & b, same))
        .select(*[values[c] for c in key], "rows_before", "rows_after", "filled_before", "filled_after", distance.alias("d"))
        .groupBy(*key)
        .agg(missing("before").alias("null_share_before"), missing("after").alias("null_share"), F.max("d").alias("shift"))
        .withColumnsRenamed({"year": "pipeline_year", "month": "pipeline_month"})
    )


# Content -------------------------------------------------------------------------


def _row_hashes(df: DataFrame, columns: list[str]) -> list[Column]:
    """Two independent hashes of a row by column name: numbers by value, NULL as a value of its own."""
    parts = []
    for name in columns:
        value = F.lit(None).cast("string")
        if name in df.columns:
            number = isinstance(df.schema[name].dataType, NumericType)
            value = F.col(name).cast("double") + F.lit(0.0) if number else F.col(name)
        parts += [value, value.isNull()]
    return [F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)") for seed in (1, 2)]


def content_by_day(offered: list[DataFrame], held: list[DataFrame]) -> DataFrame:
    """Per load period and pickup date, whether two sides hold the same rows equally often.

    Both sides are scans with their load period.  Every row adds its hashes to
    its day on one side and takes them away on the other, so only one line per
    day and task is shuffled, and the order of rows never matters.
    """
    names = sorted({c for df in (*offered, *held) for c in df.columns if c not in LINEAGE_COLUMNS})
    parts = []
    for side, scans in ((1, offered), (-1, held)):
        for df in scans:
            day = F.to_date("tpep_pickup_datetime").alias("pickup_date")
            sums = [(h * side).alias(f"h{i}") for i, h in enumerate(_row_hashes(df, names))]
            parts.append(df.select(*LOAD_PERIOD, day, F.lit(side).alias("side"), *sums))
    both = reduce(DataFrame.unionByName, parts)
    return (
        both.groupBy(*LOAD_PERIOD, "pickup_date")
        .agg(
            F.count_if(F.col("side") == 1).alias("source_rows"),
            F.count_if(F.col("side") == -1).alias("bronze_rows"),
            ((F.sum("h0") == 0) & (F.sum("h1") == 0)).alias("same"),
        )
        .withColumn("matched", F.col("same") & (F.col("source_rows") == F.col("bronze_rows")))
        .drop("same")
    )


# Corrections ---------------------------------------------------------------------


def cheapest_pairs(costs: list[list[int]]) -> list[int]:
    """For each row the column it is paired with, or -1: as many pairs as possible at the least total cost.

    Of several such choices, earlier rows take the lowest columns.  Augmenting
    paths with potentials; the tie rule is part of the costs, as digits below
    them.
    """
    rows, columns = len(costs), len(costs[0])
    width = max(rows, columns)
    base = columns + 1
    scale = base**rows
    digit = [base ** (rows - 1 - i) for i in range(rows)]
    price = lambda i, j: costs[i][j] * scale + j * digit[i] if j < columns else columns * digit[i]
    rise, fall, owner = [0] * rows, [0] * (width + 1), [-1] * (width + 1)
    for row in range(rows):
        owner[width], at = row, width
        least, source, done = [None] * width, [width] * width, [False] * (width + 1)
        while owner[at] >= 0:
            done[at] = True
            i, step, following = owner[at], None, -1
            for j in range(width):
                if done[j]:
                    continue
                reduced = price(i, j) - rise[i] - fall[j]
                if least[j] is None or reduced < least[j]:
                    least[j], source[j] = reduced, at
                if step is None or least[j] < step:
                    step, following = least[j], j
            for j in range(width + 1):
                if done[j]:
                    rise[owner[j]] += step
                    fall[j] -= step
                elif j < width:
                    least[j] -= step
            at = following
        while at != width:
            owner[at] = owner[source[at]]
            at = source[at]
        owner[width] = -1
    chosen = [-1] * rows
    for j in range(columns):
        if owner[j] >= 0:
            chosen[owner[j]] = j
    return chosen


def _with_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's matrix of costs by its pairs (row, column); -1 stands for none."""

    def match(matrix: list[list[int]]) -> list[list[int]]:
        chosen = cheapest_pairs(matrix)
        return [[i, j] for i, j in enumerate(chosen)] + [[-1, j] for j in range(len(matrix[0])) if j not in chosen]

    for batch in batches:
        at = batch.schema.get_field_index("pairs")
        pairs = pa.array([match(m) for m in batch.column(at).to_pylist()], pa.list_(pa.list_(pa.int32())))
        yield batch.set_column(at, "pairs", pairs)


def corrections(old: DataFrame, new: DataFrame, key: str = "VendorID", time: str = "tpep_pickup_datetime") -> DataFrame:
    """Each withdrawn record of a delivery next to the added one that most likely corrects it.

    Records pair only within a vendor and pickup time.  Only what the two
    deliveries do not share is grouped, and only the numbers of differing
    columns of one group meet in one place.
    """
    changed = changed_rows(old, new)
    names = old.columns
    # NULLs last: a flag before every value.
    row = "struct(" + ", ".join(f"isnull(`{c}`) AS n{i}, `{c}`" for i, c in enumerate(names)) + ")"
    copies = changed.withColumns(
        {
            "row": F.expr(row),
            "withdrawn": F.expr("greatest(old_count - new_count, 0)"),
            "added": F.expr("greatest(new_count - old_count, 0)"),
        }
    )
    # Records without a pickup time never pair, so each stands alone.
    alone = F.when(F.col(time).isNull(), F.xxhash64("row")).otherwise(F.lit(0))
    groups = copies.groupBy(F.col(key).alias("k"), F.col(time).alias("t"), alone.alias("a")).agg(
        *[
            F.expr(
                f"flatten(transform(array_sort(collect_list(if({n} > 0, struct(row, {n} AS n), null))),"
                " x -> array_repeat(x.row, int(x.n))))"
            ).alias(n)
            for n in ("withdrawn", "added")
        ]
    )
    differ = " + ".join(f"int(NOT (o.`{c}` <=> w.`{c}`))" for c in names)
    mixed = "t IS NOT NULL AND size(withdrawn) > 0 AND size(added) > 0"
    costs = F.expr(f"transform(withdrawn, o -> transform(added, w -> {differ}))")
    matched = groups.where(mixed).withColumn("pairs", costs)
    matched = matched.mapInArrow(_with_pairs, matched.schema)
    lone = groups.where(f"NOT ({mixed})").withColumn(
        "pairs", F.expr("concat(transform(withdrawn, (o, i) -> array(i, -1)), transform(added, (w, j) -> array(-1, j)))")
    )
    lines = matched.unionByName(lone).select("withdrawn", "added", F.explode("pairs").alias("pair")).select(
        *[
            F.expr(f"if(pair[{at}] >= 0, get({side}, pair[{at}]), null)").alias(name)
            for at, side, name in ((0, "withdrawn", "old"), (1, "added", "new"))
        ]
    )
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changes = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in names])
    )
    return lines.select(
        F.when(both, "corrected").when(F.col("new").isNull(), "withdrawn").otherwise("added").alias("change"),
        *[F.coalesce(f"old.{c}", f"new.{c}").alias(c) for c in (key, time)],
        F.when(both, changes).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in names if c not in (key, time) for side in ("old", "new")],
    )
