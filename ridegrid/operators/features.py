"""Time-series features of unified trips, splits, imputation and tuning folds.

History features look only at earlier trips: within a route, trips are ordered
by (date, trip_id) and every frame ends one row before the current trip.

A route can hold a large share of all trips, so no window is partitioned by
the route alone. Instead:

* a route with more than ``chunk_rows`` trips is cut into chunks of that size: its
  trips get their 1-based position from count tables (per route, date and
  trip-id prefix) and a row number inside those small groups;
* trailing frames (lags, 7- and 14-trip statistics) run in windows over the
  chunks of a route, each carrying the last ``MAX_FRAME`` trips of the previous
  one as read-only halo rows, so every frame is exact while no window holds
  more than ``chunk_rows + MAX_FRAME`` rows;
* expanding means are a running sum inside a chunk plus the total of all
  earlier chunks, taken from a small per-chunk table.

Global positions (for the chronological split) use the same two-level scheme
with (date, trip-id prefix) groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions import calendar as cal
from ridegrid.functions.stats import global_quantiles
from ridegrid.session import lookup_table, materialize

FEATURES = [
    "capacity", "distance_km", "fare_per_passenger", "transport_mode_encoded", "year", "month_num",
    "day_num", "dow", "is_weekend", "quarter", "week_of_year", "is_holiday", "lag_1", "lag_7",
    "rolling_mean_7", "rolling_mean_14", "rolling_max_7", "rolling_min_7", "rolling_std_7",
    "route_hist_mean", "modetype_hist_mean", "route_month_mean", "route_modetype_mean",
    "route_encoded", "mode_type_encoded", "operator_encoded",
]
HISTORY_FEATURES = [
    "lag_1", "lag_7", "rolling_mean_7", "rolling_mean_14", "rolling_max_7", "rolling_min_7",
    "route_hist_mean", "modetype_hist_mean", "route_month_mean", "route_modetype_mean",
]
STD_FEATURE = "rolling_std_7"
FEATURE_TABLE_COLUMNS = ["trip_id", "transport_mode", "date", "route", "mode_type", "passengers",
                         "capacity", "distance_km", "fare_per_passenger", *FEATURES[3:]]
TARGET = "passengers"
MAX_FRAME = 14
DEFAULT_CHUNK_ROWS = 400_000
ID_PREFIX_CHARS = 5
DAY_ROWS = 100_000        # so many trip ids may be sorted at once to find the first of a split
ENCODED = {"route": "route_encoded", "mode_type": "mode_type_encoded", "operator": "operator_encoded"}


# ------------------------------------------------------------ positions

def _bucket(id_col: str) -> Column:
    """An order-preserving sub-group of an id: its first characters."""
    return F.substring(F.col(id_col), 1, ID_PREFIX_CHARS)


def positions_within(df: DataFrame, group: list[str], date_col: str, id_col: str,
                     name: str = "position") -> DataFrame:
    """1-based position of each row within ``group`` (empty list: the whole
    table) in (date, id) order, without a window over a whole group.

    Rows are counted per (group, date, id prefix); the running total of those
    small counts gives each sub-group's offset, and a row number inside the
    sub-group completes the position.
    """
    sub = [*group, date_col, "_bkt"]
    d = df.withColumn("_bkt", _bucket(id_col))
    counts = d.groupBy(*sub).count()
    w = Window.orderBy(date_col, "_bkt").rowsBetween(Window.unboundedPreceding, -1)
    if group:
        w = Window.partitionBy(*group).orderBy(date_col, "_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("count").over(w), F.lit(0))).drop("count")
    if not group:  # days times prefixes, however many trips there are
        offsets = F.broadcast(offsets)
    d = join_null_safe(d, offsets, sub)
    rn = F.row_number().over(Window.partitionBy(*sub).orderBy(id_col))
    return d.withColumn(name, (F.col("_off") + rn).cast("long")).drop("_off", "_bkt")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join on ``keys`` treating null as a value (a null route is a group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


# ------------------------------------------------------ history features

def _prior_mean(df: DataFrame, totals: DataFrame | None, value: str, group: list[str], chunk: list[str],
                order: list[str], name: str) -> DataFrame:
    """Mean of ``value`` over earlier rows of ``group``.

    Rows of a group are split into ``chunk`` sub-groups that are monotone in
    ``order``; ``totals`` tells what the earlier chunks add up to.
    """
    d = _with_totals(df, totals, [*group, *chunk])
    wi = Window.partitionBy(*group, *chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    s = F.col("_os") + F.coalesce(F.sum(value).over(wi), F.lit(0.0))
    n = F.col("_on") + F.coalesce(F.count(value).over(wi), F.lit(0))
    return d.withColumn(name, F.when(n > 0, s / n)).drop("_os", "_on")


def _chunk_offsets(src: DataFrame, value: str, group: list[str], chunk: list[str]) -> DataFrame:
    """Per (group, chunk): sum and count of ``value`` over all earlier chunks of the group."""
    part = [*group, *chunk]
    tot = src.groupBy(*part).agg(F.sum(value).alias("_cs"), F.count(value).alias("_cn"))
    wc = Window.partitionBy(*group).orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    return tot.select(*part, F.coalesce(F.sum("_cs").over(wc), F.lit(0.0)).alias("_os"),
                      F.coalesce(F.sum("_cn").over(wc), F.lit(0)).alias("_on"))


def _with_totals(df: DataFrame, totals: DataFrame | None, part: list[str]) -> DataFrame:
    """``df`` with the totals of earlier chunks, 0 where there are none."""
    if totals is None:
        return df.withColumns({"_os": F.lit(0.0), "_on": F.lit(0)})
    return join_null_safe(df, totals, part).withColumns(
        {"_os": F.coalesce("_os", F.lit(0.0)), "_on": F.coalesce("_on", F.lit(0))})


def _trailing_frames(df: DataFrame, long_routes: DataFrame | None, chunk_rows: int) -> DataFrame:
    """Lags, 7/14-trip statistics and the route's expanding mean, in one window
    pass over route chunks with halo rows.

    Halo rows (the previous chunk's last ``MAX_FRAME`` trips) feed the
    trailing frames only; the expanding mean adds the chunk's running sum of
    its own rows to the totals of all earlier chunks.
    """
    u, totals = df.withColumn("_halo", F.lit(False)), None
    if long_routes is not None:
        halo = (long_routes.where(F.pmod(F.col("_pos") - 1, F.lit(chunk_rows)) >= chunk_rows - MAX_FRAME)
                .withColumns({"_chunk": F.col("_chunk") + 1, "_halo": F.lit(True)}))
        u = u.unionByName(halo)
        totals = lookup_table(_chunk_offsets(long_routes, TARGET, ["route"], ["_chunk"]))
    u = _with_totals(u, totals, ["route", "_chunk"])
    w = Window.partitionBy("route", "_chunk").orderBy("date", "trip_id")
    p = F.col(TARGET)
    w7, w14 = w.rowsBetween(-7, -1), w.rowsBetween(-14, -1)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    own = F.when(~F.col("_halo"), p)
    s = F.col("_os") + F.coalesce(F.sum(own).over(before), F.lit(0.0))
    n = F.col("_on") + F.coalesce(F.count(own).over(before), F.lit(0))
    out = u.withColumns({
        "lag_1": F.lag(p, 1).over(w),
        "lag_7": F.lag(p, 7).over(w),
        "rolling_mean_7": F.avg(p).over(w7),
        "rolling_mean_14": F.avg(p).over(w14),
        "rolling_max_7": F.max(p).over(w7),
        "rolling_min_7": F.min(p).over(w7),
        "rolling_std_7": F.stddev_samp(p).over(w7),
        "route_hist_mean": F.when(n > 0, s / n),
    })
    return out.where(~F.col("_halo")).drop("_halo", "_os", "_on")


def encoder_table(src: DataFrame, col: str, name: str) -> DataFrame:
    """Zero-based rank of every value among the sorted distinct non-null values."""
    return (src.select(col).where(F.col(col).isNotNull()).distinct()
            .withColumn(name, (F.row_number().over(Window.orderBy(col)) - 1).cast("int")))


def _in_chunks(trips: DataFrame, chunk_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Trips with the ``_chunk`` of their route, and those of the routes that have several.

    Only routes with more than ``chunk_rows`` trips are cut, so only their trips are numbered (``_pos``).
    """
    several = materialize(trips.groupBy("route").count().where(F.col("count") > chunk_rows)
                          .select("route", F.lit(True).alias("_several")))
    whole = {"_pos": F.lit(None).cast("long"), "_chunk": F.lit(0).cast("long")}
    if several.isEmpty():
        return trips.withColumns(whole), None
    df = join_null_safe(materialize(trips), F.broadcast(several), ["route"])
    cut = positions_within(df.where("_several").drop("_several"), ["route"], "date", "trip_id", "_pos")
    cut = materialize(cut.withColumn("_chunk", F.floor((F.col("_pos") - 1) / chunk_rows)))
    return df.where("_several IS NULL").drop("_several").withColumns(whole).unionByName(cut), cut


def trip_features(trips: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Calendar, history and encoding features of every unified trip.

    Trips are shuffled twice, before the features make them wide: by service type
    and day, then by route chunk. A chunk holds at least ``MAX_FRAME`` trips so that
    one chunk of halo rows covers every frame.
    """
    chunk_rows = max(chunk_rows, MAX_FRAME)
    df = trips.withColumn("_bkt", _bucket("trip_id"))
    days = lookup_table(_chunk_offsets(df, TARGET, ["mode_type"], ["date", "_bkt"]))
    df = _prior_mean(df, days, TARGET, ["mode_type"], ["date", "_bkt"], ["trip_id"], "modetype_hist_mean").drop("_bkt")
    df, long_routes = _in_chunks(df, chunk_rows)
    out = _trailing_frames(df, long_routes, chunk_rows).withColumns({
        **cal.calendar_columns(F.col("date")),
        "transport_mode_encoded": F.coalesce(
            *[F.when(F.col("transport_mode") == m, F.lit(c)) for m, c in cal.MODE_CODES.items()], F.lit(-1))})
    for kind, name in (("month_num", "route_month_mean"), ("mode_type", "route_modetype_mean")):
        totals = None
        if long_routes is not None:
            src = long_routes.withColumn("month_num", cal.calendar_columns(F.col("date"))["month_num"])
            totals = lookup_table(_chunk_offsets(src, TARGET, ["route", kind], ["_chunk"]))
        out = _prior_mean(out, totals, TARGET, ["route", kind], ["_chunk"], ["date", "trip_id"], name)
    for col, name in ENCODED.items():
        out = out.join(lookup_table(encoder_table(trips, col, name)), col, "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(-1)))
    int_cols = ["transport_mode_encoded", "year", "month_num", "day_num", "dow", "is_weekend", "quarter",
                "week_of_year", "is_holiday"]
    return out.withColumns({c: F.col(c).cast("int") for c in int_cols}).select(*FEATURE_TABLE_COLUMNS)


# ---------------------------------------------------------------- splits

TEST_FRACTION = 0.15
VALIDATION_FRACTION = 0.15


def chronological_split(features: DataFrame, test_frac: float = TEST_FRACTION,
                        val_frac: float = VALIDATION_FRACTION) -> DataFrame:
    """Add ``position`` (1-based in (date, trip_id) order) and ``split``: the
    newest max(1, floor(test_frac n)) rows are test, the max(1, floor(val_frac n))
    before them validation, the rest train."""
    df = positions_within(features, [], "date", "trip_id", "position")
    n = features.count()
    n_test = max(1, int(n * test_frac))
    n_val = max(1, int(n * val_frac))
    pos = F.col("position")
    split = (F.when(pos > n - n_test, "test").when(pos > n - n_test - n_val, "validation")
             .otherwise("train"))
    return df.withColumn("split", split)


def _trip_at(trips: DataFrame, days: dict, rank: int) -> tuple:
    """(date, trip_id) of the trip with ``rank`` earlier ones, given the trips per day."""
    for day in sorted(days):
        if rank < days[day]:
            break
        rank -= days[day]
    ids, rows, length = trips.where(F.col("date") == F.lit(day)).select(F.coalesce("trip_id", F.lit("")).alias("id")), days[day], 0
    while rows > DAY_ROWS:
        length += 3
        groups = ids.groupBy(F.substring("id", 1, length)).count().collect()
        for prefix, rows in sorted(map(tuple, groups)):
            if rank < rows:
                break
            rank -= rows
        if len(prefix) < length:  # a whole id
            return day, prefix
        ids = ids.where(F.col("id").startswith(prefix))
    return day, sorted(r[0] for r in ids.collect())[rank]


def split_label(trips: DataFrame, test_frac: float = TEST_FRACTION, val_frac: float = VALIDATION_FRACTION) -> Column:
    """The ``split`` that ``chronological_split`` gives, as an expression over ``date`` and ``trip_id``.

    Only the first trips of the validation and the test split are looked up, so
    labelling trips takes no join or shuffle. Every trip needs a date.
    """
    days = {r["date"]: r["count"] for r in trips.groupBy("date").count().collect()}
    n = sum(days.values())
    if not n:
        return F.lit("train")
    test = n - max(1, int(n * test_frac))
    validation = max(0, test - max(1, int(n * val_frac)))

    def since(rank: int) -> Column:
        day, trip = _trip_at(trips, days, rank)
        return (F.col("date") > F.lit(day)) | ((F.col("date") == F.lit(day)) & (F.col("trip_id") >= F.lit(trip)))

    return F.when(since(test), "test").when(since(validation), "validation").otherwise("train")


def time_series_folds(split_df: DataFrame, n_splits: int = 3) -> DataFrame:
    """Expanding folds over train and validation rows in position order.

    With n such rows and b = n // (n_splits + 1), fold f tests positions
    n - (n_splits + 1 - f) b + 1 ... n - (n_splits - f) b and trains on every
    earlier position.
    """
    tv = split_df.where(F.col("split").isin("train", "validation")).select("trip_id", "position")
    n = tv.count()
    b = n // (n_splits + 1)
    folds = F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("fold")
    x = tv.select("trip_id", "position", folds)
    test_lo = F.lit(n) - (n_splits + 1 - F.col("fold")) * b + 1
    test_hi = F.lit(n) - (n_splits - F.col("fold")) * b
    role = F.when(F.col("position") < test_lo, "train").when(F.col("position") <= test_hi, "test")
    return (x.withColumn("role", role).where(F.col("role").isNotNull())
            .select(F.col("fold").cast("int"), "trip_id", "role", "position"))


# ------------------------------------------------------------ imputation

def fit_fill_values(train: DataFrame, features: list[str] = FEATURES) -> dict:
    """Fill values learned from train rows: median riders for history features, the
    deviation of riders for ``rolling_std_7``, their own median for all others."""
    own = [f for f in features if f not in HISTORY_FEATURES and f != STD_FEATURE]
    med = global_quantiles(train, {f: [0.5] for f in [TARGET, *own]})
    fills = {f: med[(f if f in own else TARGET, 0.5)] for f in features}
    if STD_FEATURE in features:
        fills[STD_FEATURE] = train.agg(F.stddev_samp(TARGET)).first()[0]
    return fills


def route_medians(train: DataFrame, features: list[str] = [TARGET]) -> DataFrame:
    """Exact per-route train medians, as ``_rm_<feature>``.

    Trips are counted per route and value first, so a busy route is no more than its distinct values.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                                for f in features])).alias("pair")
    counts = train.select("route", pairs).groupBy("route", "pair.feature", "pair.v").count()
    return lookup_table(counts.groupBy("route").agg(*[
        F.percentile(F.when(F.col("feature") == f, F.col("v")), F.lit(0.5), F.col("count")).alias(f"_rm_{f}")
        for f in features]))


def impute(df: DataFrame, fills: dict, per_route: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Fill nulls: history features by the route's median riders where the route is
    known, everything else by its fill value, then 0."""
    median = f"_rm_{TARGET}"
    out = df.join(per_route.where(F.col("route").isNotNull()), "route", "left")

    def filled(f: str) -> Column:
        known = [F.col(f).cast("double"), *([F.col(median)] if f in HISTORY_FEATURES else [])]
        return F.coalesce(*known, F.lit(float(fills.get(f) or 0.0)))

    return out.withColumns({f: filled(f) for f in features}).drop(median)


def usable_features(train: DataFrame, features: list[str] = FEATURES) -> list[str]:
    """Listed features that exist and are not entirely null on the train rows."""
    present = [f for f in features if f in train.columns]
    row = train.agg(*[F.count(f).alias(f) for f in present]).first()
    return [f for f in present if row[f]]
