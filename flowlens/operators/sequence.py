"""Ordered per-key scans that stay balanced when one key holds a large share of rows.

Running totals, row numbers, "the next row of this key" and activity segments all
need a key's rows in order.  A plain ``Window.partitionBy(key)`` sends every row of a
key to one task, so a key holding a third of the data would stall the job.

Here each hot key is cut into *runs*: contiguous ranges of its order, cut by row counts
so that none exceeds twice ``flowlens.sequence.rowsPerRun`` rows.  Windows are evaluated per
``(key, run)``, each run's totals are scanned per key over the (few) runs, and the
carry from earlier runs is joined back on ``(key, run)``.  Keys below the threshold
keep a single run, so the common case is one ordinary window.

Order columns sort ascending with nulls last.  Rows that tie on every order column
must be identical copies; they are then interchangeable.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.joins import broadcast_if_small
from flowlens.sources.tables import stored_table

RUN_ROWS_CONF = "flowlens.sequence.rowsPerRun"
DEFAULT_RUN_ROWS = 2_000_000
# A run is cut into at most this many pieces at a time, at quantiles that are this exact (one in ...).
PIECES, QUANTILE_ACCURACY = 64, 2_000
# Runs are cut again at most so often; their numbers then still fit 64 bits.
MOST_CUTS = 8

KINDS = ("sum", "count", "max", "min", "first")


@dataclass
class Runs:
    df: DataFrame
    keys: list[str]
    order: list[str]
    split: bool

    @property
    def part(self) -> list[str]:
        return self.keys + ["_run"] if self.split else list(self.keys)


def order_columns(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def _as_long(df: DataFrame, name: str) -> Column:
    dtype = dict(df.dtypes)[name]
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(name).cast("timestamp"))
    return F.col(name).cast("long")


def _run_rows(df: DataFrame, run_rows: int | None) -> int:
    if run_rows:
        return run_rows
    return int(df.sparkSession.conf.get(RUN_ROWS_CONF, str(DEFAULT_RUN_ROWS)))


def split_runs(df: DataFrame, keys: list[str], order: list[str], run_rows: int | None = None) -> Runs:
    """Add ``_run``, a per-key run number that grows with the key's order.

    A run with more than twice the wanted rows is cut at quantiles of its first order column that
    tells its rows apart, and so are the pieces, until no run is larger.  Only identical copies of
    one row cannot be told apart.
    """
    limit = _run_rows(df, run_rows)
    part = [*keys, "_run"]
    df = df.withColumn("_run", F.lit(0).cast("long"))
    split = False
    for _ in range(MOST_CUTS):
        heavy = df.groupBy(*part).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 2 * limit)
        if not heavy.limit(1).count():
            break
        cuts = stored_table(_cut_points(df, part, order, heavy, limit), "runs")
        if not cuts.limit(1).count():
            break
        df, split = _cut(df, part, order, cuts), True
    return Runs(df, keys, order, split)


def _cut_points(df: DataFrame, part: list[str], order: list[str], heavy: DataFrame, limit: int) -> DataFrame:
    """For each heavy run, the number of the order column to cut it by and ascending values of that column."""
    shares = [i / PIECES for i in range(1, PIECES)]
    rows = df.join(broadcast_if_small(heavy), part)
    found = []
    for i, name in enumerate(order):
        value = _as_long(df, name)
        differ = (F.min(value) < F.max(value)) | F.count(value).between(1, F.count(F.lit(1)) - 1)
        values = F.percentile_approx(value, shares, QUANTILE_ACCURACY)
        found.append(F.when(differ, F.struct(F.lit(i).alias("_by"), values.alias("_at"))))
    cuts = rows.groupBy(*part, "_n").agg(F.coalesce(*found).alias("_cut")).where("_cut is not null")
    # Of the quantiles, as many stay as give pieces of about the wanted size.
    step = F.greatest(F.floor(F.lit(PIECES * limit) / F.col("_n")), F.lit(1))
    kept = F.filter("_cut._at", lambda _, i: (i + 1) % step == 0)
    return cuts.select(*part, "_cut._by", F.array_distinct(kept).alias("_at"))


def _cut(df: DataFrame, part: list[str], order: list[str], cuts: DataFrame) -> DataFrame:
    """Number the pieces: rows between two cut points, rows equal to one, and rows without a value last."""
    value = F.coalesce(*[F.when(F.col("_by") == i, _as_long(df, name)) for i, name in enumerate(order)])
    before = F.size(F.filter("_at", lambda at: at < F.col("_value")))
    piece = (
        F.when(F.col("_by").isNull(), 0)
        .when(F.col("_value").isNull(), 2 * F.size("_at") + 1)
        .otherwise(2 * before + F.array_contains("_at", F.col("_value")).cast("int"))
    )
    joined = df.join(broadcast_if_small(cuts), part, "left").withColumn("_value", value)
    return joined.withColumn("_run", F.col("_run") * 2 * (PIECES + 1) + piece).drop("_by", "_at", "_value")


def _order_key(order: list[str]) -> Column:
    """A struct that sorts like ``order`` ascending with nulls last."""
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    return F.struct(*parts)


def _window(part: list[str], order: list[str]) -> Window:
    spec = Window.partitionBy(*part) if part else Window.partitionBy(F.lit(0))
    return spec.orderBy(*order_columns(order))


def _local(kind: str, col: Column, w) -> Column:
    if kind == "sum":
        return F.sum(col).over(w)
    if kind == "count":
        return F.count(col).over(w)
    if kind == "max":
        return F.max(col).over(w)
    if kind == "min":
        return F.min(col).over(w)
    if kind == "first":
        return F.first(col).over(w)
    raise ValueError(f"unknown running aggregate {kind!r}; use one of {KINDS}")


def _total(kind: str, col: Column, order: list[str]) -> Column:
    if kind == "first":
        return F.min_by(col, _order_key(order))
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind](col)


def _carry(kind: str, col: Column, w) -> Column:
    if kind == "first":
        return F.first(col).over(w)
    if kind == "count":
        return F.sum(col).over(w)
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](col).over(w)


def _combine(kind: str, carry: Column, local: Column, prev_runs: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    return F.when(prev_runs > 0, carry).otherwise(local)


def prefix_on_runs(
    runs: Runs, aggs: dict[str, tuple[str, Column]], inclusive: bool = True
) -> DataFrame:
    """Running aggregates over each key's rows in order; adds one column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of sum, count, max,
    min or first.  ``inclusive=False`` aggregates the rows strictly before each row.
    """
    return scan_runs(runs, aggs, inclusive).df.drop("_run")


def scan_runs(runs: Runs, aggs: dict[str, tuple[str, Column]], inclusive: bool = True) -> Runs:
    """``prefix_on_runs`` for one of several scans: the result can be scanned again as it is."""
    tmp = {name: f"_v_{name}" for name in aggs}
    base = runs.df.withColumns({tmp[n]: col for n, (_, col) in aggs.items()})
    end = Window.currentRow if inclusive else -1
    w = _window(runs.part, runs.order).rowsBetween(Window.unboundedPreceding, end)
    out = base.withColumns(
        {f"_l_{n}": _local(kind, F.col(tmp[n]), w) for n, (kind, _) in aggs.items()}
    )
    if not runs.split:
        out = out.withColumnsRenamed({f"_l_{n}": n for n in aggs})
        return replace(runs, df=out.drop(*tmp.values()))

    totals = base.groupBy(*runs.part).agg(
        *[_total(kind, F.col(tmp[n]), runs.order).alias(f"_t_{n}") for n, (kind, _) in aggs.items()]
    )
    wc = (Window.partitionBy(*runs.keys) if runs.keys else Window.partitionBy(F.lit(0))).orderBy(
        "_run"
    ).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *runs.part,
        F.count(F.lit(1)).over(wc).alias("_prev_runs"),
        *[_carry(kind, F.col(f"_t_{n}"), wc).alias(f"_c_{n}") for n, (kind, _) in aggs.items()],
    )
    joined = out.join(carry, runs.part, "left")
    result = joined.withColumns(
        {
            n: _combine(kind, F.col(f"_c_{n}"), F.col(f"_l_{n}"), F.col("_prev_runs"))
            for n, (kind, _) in aggs.items()
        }
    )
    drop = list(tmp.values()) + [f"_l_{n}" for n in aggs] + [f"_c_{n}" for n in aggs]
    return replace(runs, df=result.drop(*drop, "_prev_runs"))


def prefix_agg(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: dict[str, tuple[str, Column]],
    inclusive: bool = True,
    run_rows: int | None = None,
) -> DataFrame:
    """Running aggregates per key in order (see ``prefix_on_runs``)."""
    return prefix_on_runs(split_runs(df, keys, order, run_rows), aggs, inclusive)


def row_index(
    df: DataFrame, keys: list[str], order: list[str], name: str = "idx", run_rows: int | None = None
) -> DataFrame:
    """1-based position of each row within its key's order."""
    return prefix_agg(df, keys, order, {name: ("count", F.lit(1))}, run_rows=run_rows)


def with_neighbors(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    cols: dict[str, tuple[str, int]],
    run_rows: int | None = None,
) -> DataFrame:
    """Add values from the row ``offset`` places later (negative: earlier) in the key's order.

    ``cols`` maps an output name to ``(source column, offset)``.  Without hot keys this
    is ``lead``/``lag`` over a per-key window.  With hot keys and offsets of one, the
    neighbour is taken inside the row's run, and a run's edge rows get it from a small
    table holding each run's first and last row; other offsets number every row with a
    balanced scan and join on ``(key, position)``, a key with unique values.
    """
    runs = split_runs(df, keys, order, run_rows)
    if not runs.split:
        w = _window(keys, order)
        return df.withColumns({name: F.lead(src, off).over(w) for name, (src, off) in cols.items()})
    if all(abs(off) == 1 for _, off in cols.values()):
        return _edge_neighbors(runs, cols)
    numbered = prefix_on_runs(runs, {"_pos": ("count", F.lit(1))})
    result = numbered
    for off in sorted({off for _, off in cols.values()}):
        names = {name: src for name, (src, o) in cols.items() if o == off}
        other = numbered.select(
            *keys,
            (F.col("_pos") - F.lit(off)).alias("_pos"),
            *[F.col(src).alias(name) for name, src in names.items()],
        )
        result = result.join(other, keys + ["_pos"], "left")
    return result.drop("_pos")


def _edge_neighbors(runs: Runs, cols: dict[str, tuple[str, int]]) -> DataFrame:
    """Next/previous-row values for split keys: inside each run, then across run edges."""
    keys, part = runs.keys, runs.part
    w = _window(part, runs.order)
    sources = sorted({src for src, _ in cols.values()})
    local = runs.df.withColumns(
        {
            "_has_next": F.lead(F.lit(True), 1).over(w),
            "_has_prev": F.lag(F.lit(True), 1).over(w),
            **{name: F.lead(src, off).over(w) for name, (src, off) in cols.items()},
        }
    )
    key = _order_key(runs.order)
    row = F.struct(*[F.col(c).alias(c) for c in sources])
    edges = runs.df.groupBy(*part).agg(
        F.min_by(row, key).alias("_first"), F.max_by(row, key).alias("_last")
    )
    wr = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("_run")
    edges = edges.select(
        *part,
        F.lead("_first", 1).over(wr).alias("_next_first"),
        F.lag("_last", 1).over(wr).alias("_prev_last"),
    )
    joined = local.join(edges, part, "left")
    fixed = {}
    for name, (src, off) in cols.items():
        if off == 1:
            fixed[name] = F.when(F.col("_has_next").isNull(), F.col("_next_first")[src]).otherwise(F.col(name))
        else:
            fixed[name] = F.when(F.col("_has_prev").isNull(), F.col("_prev_last")[src]).otherwise(F.col(name))
    return joined.withColumns(fixed).drop("_has_next", "_has_prev", "_next_first", "_prev_last", "_run")


def segment_rows(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time: Column,
    gap: int,
    run_rows: int | None = None,
) -> DataFrame:
    """Number each key's activity segments and the rows within them.

    A key's first row opens segment 1; a row whose ``time`` is at least ``gap`` after the
    key's previous row opens the next one (expiring keyed state: state is gone once the
    gap reaches the time-to-live).  ``time`` is numeric, in the same unit as ``gap``.
    Adds ``segment`` and ``pos`` (1-based position within the segment).

    Rows are numbered first and the number breaks every later tie, so identical copies
    of a row land in a consistent order across the scans.
    """
    base = row_index(df.withColumn("_t", time.cast("long")), keys, order, "_idx", run_rows)
    order2 = order + ["_idx"]
    prev = with_neighbors(base, keys, order2, {"_prev_t": ("_t", -1)}, run_rows)
    flagged = prev.withColumn(
        "_start",
        (F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") >= F.lit(gap))).cast("int"),
    )
    started = prefix_agg(
        flagged,
        keys,
        order2,
        {
            "segment": ("sum", F.col("_start")),
            "_seg_first": ("max", F.when(F.col("_start") == 1, F.col("_idx"))),
        },
        run_rows=run_rows,
    )
    return (
        started.withColumn("segment", F.col("segment").cast("long"))
        .withColumn("pos", (F.col("_idx") - F.col("_seg_first") + 1).cast("long"))
        .drop("_t", "_prev_t", "_start", "_idx", "_seg_first")
    )
