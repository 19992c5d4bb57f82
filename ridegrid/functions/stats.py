"""Statistics helpers shared by the cleaners and reports.

Quantiles are exact with linear interpolation, the definition of the usual
dataframe libraries. Whole-column quantiles use ``global_quantiles``, whose
memory is bounded by a sketch bracket; per-group ones use Spark's
``percentile`` aggregate, which keeps one counter per distinct value of a
group (small for counts of riders and seats). The ``approx_*`` jobs use
``percentile_approx`` alone.

Scalars that parameterise a later expression (a median, a fence) are fetched
with one aggregate row; they are a handful of numbers whatever the data size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_quantile(c: Column | str, q: float) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.percentile(c, F.lit(q))


def fill_with(c: str, value) -> Column:
    """Fill nulls of ``c`` with a constant fetched earlier (null stays null if it is null)."""
    if value is None:
        return F.col(c)
    return F.coalesce(F.col(c), F.lit(float(value)))


def clip_keep_null(c: Column, lo=None, hi=None) -> Column:
    """Clip to [lo, hi]; null stays null (``least``/``greatest`` alone would fill it)."""
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(c.isNotNull(), out)


def pearson(a: str, b: str) -> Column:
    """Pearson r over rows where both are non-null; null when fewer than two such
    rows or either side has zero variance (Spark's ``corr`` would divide by zero)."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a))
    y = F.when(both, F.col(b))
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), r)


SKETCH_ACCURACY = 10_000
MAX_BRACKET_ROWS = 200_000


def global_quantiles(df: DataFrame, wanted: dict[str, list[float]], accuracy: int = SKETCH_ACCURACY,
                     max_bracket_rows: int = MAX_BRACKET_ROWS) -> dict[tuple[str, float], float | None]:
    """Exact quantiles (linear interpolation between order statistics, as
    ``percentile``) of whole columns, with memory bounded however many distinct
    values a column holds.

    ``percentile`` keeps every distinct value in one task. Here a quantile
    sketch (``percentile_approx``, rank error at most n / accuracy) brackets the
    two order statistics each quantile needs; the rows below each bracket are
    counted and only the distinct values inside the brackets (about
    2 n / accuracy rows) are counted and collected. All requested quantiles
    share four passes over ``df`` (callers persist an expensive ``df``); a
    bracket with more than ``max_bracket_rows`` distinct values is narrowed
    again on its own.
    """
    cols = list(wanted)
    base = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    st = base.agg(*[F.count(f"c{i}").alias(f"n{i}") for i in range(len(cols))],
                  *[F.min(f"c{i}").alias(f"mn{i}") for i in range(len(cols))],
                  *[F.max(f"c{i}").alias(f"mx{i}") for i in range(len(cols))],
                  *[F.approx_count_distinct(f"c{i}").alias(f"d{i}") for i in range(len(cols))]).first()
    out: dict[tuple[str, float], float | None] = {}
    specs, few = [], []
    for i, c in enumerate(cols):
        n = st[f"n{i}"]
        if n and st[f"d{i}"] <= max_bracket_rows // 2:
            few.append((i, c))
            continue
        for q in wanted[c]:
            if not n:
                out[(c, q)] = None
                continue
            pos = q * (n - 1)
            k = int(math.floor(pos))
            err = n // accuracy + 2
            specs.append({"col": c, "i": i, "q": q, "n": n, "frac": pos - k, "ranks": (k, min(k + 1, n - 1)),
                          "p": (max(0.0, (k - err) / n), min(1.0, (k + 1 + err + 1) / n))})
    if few:
        # Few distinct values: their exact counts are small enough to collect whole.
        pairs = F.array(*[F.when(F.col(f"c{i}").isNotNull(), F.struct(F.lit(i).alias("k"), F.col(f"c{i}").alias("v")))
                          for i, _ in few])
        hist: dict[int, list] = {}
        for r in (base.select(F.explode(pairs).alias("e")).where(F.col("e").isNotNull())
                  .groupBy("e.k", "e.v").count().collect()):
            hist.setdefault(r["k"], []).append((r["v"], r["count"]))
        for i, c in few:
            vals = sorted(hist.get(i, []))
            n = st[f"n{i}"]
            for q in wanted[c]:
                pos = q * (n - 1)
                k = int(math.floor(pos))
                a, b = _value_at(vals, k), _value_at(vals, min(k + 1, n - 1))
                out[(c, q)] = a + (pos - k) * (b - a)
    if not specs:
        return out
    approx = base.agg(*[F.percentile_approx(f"c{s['i']}", list(s["p"]), accuracy).alias(f"a{j}")
                        for j, s in enumerate(specs)]).first()
    for j, s in enumerate(specs):
        s["lo"] = st[f"mn{s['i']}"] if s["p"][0] <= 0 else approx[f"a{j}"][0]
        s["hi"] = st[f"mx{s['i']}"] if s["p"][1] >= 1 else approx[f"a{j}"][1]
    def inside(s):
        v = F.col(f"c{s['i']}")
        return (v >= F.lit(s["lo"])) & (v <= F.lit(s["hi"]))
    counts = base.agg(*[e for j, s in enumerate(specs) for e in (
        F.count_if(F.col(f"c{s['i']}") < F.lit(s["lo"])).alias(f"u{j}"),
        F.count_if(F.col(f"c{s['i']}") <= F.lit(s["hi"])).alias(f"t{j}"),
        F.approx_count_distinct(F.when(inside(s), F.col(f"c{s['i']}"))).alias(f"d{j}"))]).first()
    small, large = [], []
    for j, s in enumerate(specs):
        s["below"] = counts[f"u{j}"]
        ok = s["below"] <= s["ranks"][0] and s["ranks"][1] < counts[f"t{j}"]
        (small if ok and counts[f"d{j}"] <= max_bracket_rows // 2 else large).append((j, s))
    if small:
        pairs = F.array(*[F.when(inside(s), F.struct(F.lit(j).alias("k"), F.col(f"c{s['i']}").alias("v")))
                          for j, s in small])
        local: dict[int, list] = {}
        for r in (base.select(F.explode(pairs).alias("e")).where(F.col("e").isNotNull())
                  .groupBy("e.k", "e.v").count().collect()):
            local.setdefault(r["k"], []).append((r["v"], r["count"]))
        for j, s in small:
            vals = sorted(local.get(j, []))
            a = _value_at(vals, s["ranks"][0] - s["below"])
            b = _value_at(vals, s["ranks"][1] - s["below"])
            out[(s["col"], s["q"])] = a + s["frac"] * (b - a)
    for _, s in large:
        vals = base.select(F.col(f"c{s['i']}").alias("v")).where(F.col("v").isNotNull())
        out[(s["col"], s["q"])] = _exact_rank_quantile(vals, s["n"], s["q"], accuracy, max_bracket_rows)
    return out


def _value_at(pairs: list[tuple[float, int]], rank: int) -> float:
    seen = 0
    for v, c in pairs:
        seen += c
        if rank < seen:
            return v
    return pairs[-1][0]


def value_at_rank(df: DataFrame, col: str, rank: int, accuracy: int = SKETCH_ACCURACY,
                  max_rows: int = MAX_BRACKET_ROWS) -> float | None:
    """The value of the 0-based ``rank``-th smallest non-null ``col`` (bounded memory)."""
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = vals.count()
    if not n:
        return None
    rank = max(0, min(rank, n - 1))
    return _exact_rank_quantile(vals, n, 0.0, accuracy, max_rows, ranks=(rank, rank))


def _exact_rank_quantile(vals: DataFrame, n: int, q: float, accuracy: int, max_rows: int,
                         max_rounds: int = 8, ranks: tuple[int, int] | None = None) -> float:
    """Order statistics k and k + 1 (k = floor(q (n - 1))) interpolated, found by
    narrowing a value bracket until its distinct values fit in ``max_rows``."""
    pos = q * (n - 1)
    k = int(math.floor(pos))
    frac = pos - k
    if ranks is None:
        ranks = (k, min(k + 1, n - 1))
    else:
        frac = 0.0
    below, inside, size = 0, vals, n
    for _ in range(max_rounds):
        counts = inside.groupBy("v").count()
        if counts.limit(max_rows + 1).count() <= max_rows:
            pairs = sorted((r[0], r[1]) for r in counts.collect())
            a = _value_at(pairs, ranks[0] - below)
            b = _value_at(pairs, ranks[1] - below)
            return a + frac * (b - a)
        err = size // accuracy + 2
        p_lo = max(0.0, (ranks[0] - below - err) / size)
        p_hi = min(1.0, (ranks[1] - below + err + 1) / size)
        row = inside.agg(F.percentile_approx("v", [p_lo, p_hi], accuracy).alias("b"),
                         F.min("v").alias("mn"), F.max("v").alias("mx")).first()
        lo = row["mn"] if p_lo <= 0 else row["b"][0]
        hi = row["mx"] if p_hi >= 1 else row["b"][1]
        st = inside.agg(F.count_if(F.col("v") < lo).alias("under"),
                        F.count_if(F.col("v") <= hi).alias("upto")).first()
        if not (below + st["under"] <= ranks[0] and ranks[1] < below + st["upto"]):
            lo, hi = row["mn"], row["mx"]
            st = {"under": 0, "upto": size}
        below += st["under"]
        size = st["upto"] - st["under"]
        inside = inside.where((F.col("v") >= lo) & (F.col("v") <= hi))
    raise RuntimeError("quantile bracket did not narrow")
