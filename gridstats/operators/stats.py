"""Global and local spatial autocorrelation statistics.

Inputs are tables, never driver-side arrays:

* ``values``: ``<value keys>, cell_id, value``. A cell missing from a group
  counts as value 0, so sparse counts need no zero rows.
* ``weights``: ``<weight keys>, src, dst, weight``; directed, unique pairs
  with ``src <> dst``.
* ``groups``: one row per result, ``<value keys>, <weight keys>, n``, where
  ``n`` is the number of cells and depends only on the value keys.

Value keys (a month, a category, a grid) split the values; weight keys (a
distance band, a grid) split the weights; a key in both (a grid) matches
them. Every statistic is computed for all groups in one plan of joins and
aggregations over tables whose size is that of the grid and its weights.
Sums are centred on the group mean before powers are taken, and an
undefined statistic is null.

Sources: Moran (1950), Geary (1954), Cliff and Ord (1981), Getis and Ord
(1992), Ord and Getis (1995).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstats.operators.indexing import with_ordered_index
from gridstats.operators.weights import degrees


def _keys(*groups: Sequence[str]) -> list[str]:
    out: list[str] = []
    for g in groups:
        for k in g:
            if k not in out:
                out.append(k)
    return out


def attach(base: DataFrame, agg: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Add the columns of a per-group aggregate to ``base``.

    With keys this is an equi-join on them. Without keys ``agg`` has exactly
    one row (a global aggregate); it is computed once and its values are
    added as typed literals, as a scalar subquery would.
    """
    k = list(keys)
    if k:
        return base.join(agg, k, how)
    return with_scalars(base, agg)


def with_scalars(base: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of a one-row aggregate to every row of ``base``."""
    row = one_row.first()
    fields = one_row.schema.fields
    values = [None] * len(fields) if row is None else list(row)
    return base.select("*", *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, fields)])


def _f(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def combine_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    The frames are stacked with ``unionByName`` (each fills the others'
    columns with null) and folded with one ``max`` per column, so all of
    them are computed in a single plan and job, with no join.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols.extend(c for c in f.columns if c not in cols)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def _raw_moments(values: DataFrame, vk: list[str]) -> DataFrame:
    """Per value group, in one pass: present rows, power sums, range and the
    central moments of the present values (Spark's stable aggregates)."""
    x = _f("value")
    return values.groupBy(*vk).agg(
        F.count(F.lit(1)).alias("present"),
        F.sum(x).alias("m1"),
        F.sum(x * x).alias("m2"),
        F.sum(x * x * x).alias("m3"),
        F.sum(x * x * x * x).alias("m4"),
        F.min(x).alias("rmin"),
        F.max(x).alias("rmax"),
        F.var_pop(x).alias("_var"),
        F.skewness(x).alias("_skew"),
        F.kurtosis(x).alias("_kurt"),
    )


def _derive_moments(df: DataFrame) -> DataFrame:
    """Mean over all ``n`` cells, centred sums of powers and the range.

    Absent cells are zeros. With ``e`` the deviations of the present values
    from their own mean ``m_p`` and ``d = m_p - m``, the present values add
    ``sum e^2 + n_p d^2`` and ``sum e^4 + 4 d sum e^3 + 6 d^2 sum e^2 +
    n_p d^4``; each absent cell adds ``m^2`` and ``m^4``.
    """
    zero = F.lit(0.0)
    n = _f("n")
    np_ = F.coalesce(F.col("present"), F.lit(0)).cast("double")
    m1 = F.coalesce(F.col("m1"), zero)
    mean = F.try_divide(m1, n)
    mp = F.when(np_ > 0, m1 / np_).otherwise(zero)
    c2 = F.coalesce(F.col("_var"), zero) * np_
    c3 = F.coalesce(F.col("_skew") * F.pow(c2, 1.5) / F.sqrt(np_), zero)
    c4 = F.coalesce((F.col("_kurt") + 3) * c2 * c2 / np_, zero)
    d = mp - mean
    absent = n - np_
    has_zero = np_ < n
    return df.select(
        *[c for c in df.columns if c not in ("n", "present", "m1", "m2", "m3", "m4", "rmin", "rmax", "_var", "_skew", "_kurt")],
        F.col("n").cast("bigint").alias("n"),
        np_.cast("bigint").alias("present"),
        m1.alias("m1"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("m2", "m3", "m4")],
        mean.alias("mean"),
        (c2 + np_ * d * d + absent * mean * mean).alias("sum_z2"),
        (c4 + 4 * d * c3 + 6 * d * d * c2 + np_ * F.pow(d, 4) + absent * F.pow(mean, 4)).alias("sum_z4"),
        F.when(has_zero, F.least(F.coalesce("rmin", zero), zero)).otherwise(F.col("rmin")).alias("vmin"),
        F.when(has_zero, F.greatest(F.coalesce("rmax", zero), zero)).otherwise(F.col("rmax")).alias("vmax"),
    )


def value_moments(values: DataFrame, sizes: DataFrame, value_keys: Sequence[str] = ()) -> DataFrame:
    """Per value group: ``n``, present rows, power sums ``m1..m4``, mean,
    centred sums ``sum_z2`` and ``sum_z4`` and the range ``vmin, vmax``.

    ``sizes`` has ``<value keys>, n``. Absent cells count as zeros.
    """
    vk = list(value_keys)
    raw = _raw_moments(values, vk)
    if vk:
        base = sizes.select(*vk, "n").join(raw, vk, "left")
    else:
        base = combine_rows([sizes.select("n"), raw])
    return _derive_moments(base)


def _centred(values: DataFrame, vk: list[str]) -> DataFrame:
    """``<value keys>, cell_id, x, q``: each value and its distance from the
    mean of the group's value rows."""
    pivot = values.groupBy(*vk).agg(F.avg(_f("value")).alias("_c"))
    x = attach(values.select(*vk, "cell_id", _f("value").alias("x")), pivot, vk)
    return x.select(*vk, "cell_id", "x", (F.col("x") - F.col("_c")).alias("q"))


def _cell_sums(x: DataFrame, degree: DataFrame, allk: list[str], on: list[str]) -> DataFrame:
    """Sums over cells with a value: of ``d``, ``q d`` and ``x^2 d`` for their degrees ``d``."""
    d = F.col("degree")
    return x.join(degree, on).groupBy(*allk).agg(
        F.sum(d).alias("dp"), F.sum(F.col("q") * d).alias("r1"), F.sum(F.col("x") * F.col("x") * d).alias("r2")
    )


def cross_sums(
    values: DataFrame, weights: DataFrame, value_keys: Sequence[str] = (), weight_keys: Sequence[str] = ()
) -> DataFrame:
    """Per group of all keys, sums over pairs whose two cells have values.

    With ``q`` a value's distance from the mean of the value rows: ``p = sum
    w x_i x_j``, ``wp = sum w``, ``q1 = sum w (q_i + q_j)``, ``q2 = sum w q_i
    q_j``, ``qd = sum w (q_i - q_j)^2`` and ``p2 = sum w (x_i^2 + x_j^2)``, in
    one pass over the pairs. Values are centred before they are multiplied,
    so a large common offset costs no digits.
    """
    vk, wk = list(value_keys), list(weight_keys)
    common = [k for k in vk if k in wk]
    only_v = [k for k in vk if k not in wk]
    x = _centred(values, vk)
    xs = x.select(*vk, F.col("cell_id").alias("src"), F.col("x").alias("x_i"), F.col("q").alias("q_i"))
    xd = x.select(*vk, F.col("cell_id").alias("dst"), F.col("x").alias("x_j"), F.col("q").alias("q_j"))
    pairs = weights.select(*wk, "src", "dst", _f("weight").alias("w")).join(xs, [*common, "src"]).join(
        xd, [*common, *only_v, "dst"]
    )
    w, xi, xj, qi, qj = (F.col(c) for c in ("w", "x_i", "x_j", "q_i", "q_j"))
    return pairs.groupBy(*_keys(vk, wk)).agg(
        F.sum(w * xi * xj).alias("p"),
        F.sum(w).alias("wp"),
        F.sum(w * (qi + qj)).alias("q1"),
        F.sum(w * qi * qj).alias("q2"),
        F.sum(w * (qi - qj) * (qi - qj)).alias("qd"),
        F.sum(w * (xi * xi + xj * xj)).alias("p2"),
    )


def _weight_parts(weights: DataFrame, wk: list[str]) -> list[DataFrame]:
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    pair = weights.groupBy(*wk, lo.alias("_lo"), hi.alias("_hi")).agg(F.sum("weight").alias("_t"))
    s1_term = F.when(F.col("_lo") == F.col("_hi"), 2 * F.col("_t") * F.col("_t")).otherwise(F.col("_t") * F.col("_t"))
    s1 = pair.groupBy(*wk).agg(F.sum(s1_term).alias("s1"))
    s0 = weights.groupBy(*wk).agg(F.sum("weight").alias("s0"), F.count(F.lit(1)).alias("pairs"))
    s2 = degrees(weights, wk).groupBy(*wk).agg(F.sum(F.col("degree") * F.col("degree")).alias("s2"))
    return [s0, s1, s2]


def _symmetric_parts(values: DataFrame, weights: DataFrame, vk: list[str], wk: list[str]):
    """Weight totals and degree sums of symmetric weights from one per-cell
    aggregate: with ``w_ij = w_ji`` a cell's degree is twice its row sum,
    ``s1 = 2 sum w_ij^2`` and ``s2 = sum_i (2 sum_j w_ij)^2``."""
    common = [k for k in vk if k in wk]
    allk = _keys(vk, wk)
    w = _f("weight")
    rows = weights.groupBy(*wk, "src").agg(
        F.sum(w).alias("_out"), F.sum(w * w).alias("_out2"), F.count(F.lit(1)).alias("_pairs")
    )
    totals = rows.groupBy(*wk).agg(
        F.sum("_out").alias("s0"),
        F.sum("_pairs").alias("pairs"),
        (2 * F.sum("_out2")).alias("s1"),
        F.sum(4 * F.col("_out") * F.col("_out")).alias("s2"),
    )
    degree = rows.select(*wk, F.col("src").alias("cell_id"), (2 * F.col("_out")).alias("degree"))
    r = _cell_sums(_centred(values, vk), degree, allk, [*common, "cell_id"])
    return [totals], r


def global_sums(
    values: DataFrame,
    weights: DataFrame,
    groups: DataFrame,
    value_keys: Sequence[str] = (),
    weight_keys: Sequence[str] = (),
    symmetric: bool = False,
) -> DataFrame:
    """Per group: n, moments of the values, weight totals and cross sums.

    ``sum_cross = sum w_ij z_i z_j`` and ``sum_diff2 = sum w_ij (x_i -
    x_j)^2`` follow from the sparse sums: with mean m,
    ``sum_cross = p - m r1 + m^2 s0`` and ``sum_diff2 = r2 - 2 p``. Without
    keys every part is a one-row aggregate and all are computed in one job.
    With ``symmetric`` the caller asserts ``w_ij = w_ji`` for every pair;
    the weight totals then need one aggregation by cell instead of a
    shuffle by unordered pair.
    """
    vk, wk = list(value_keys), list(weight_keys)
    allk = _keys(vk, wk)
    raw = _raw_moments(values, vk)
    if symmetric:
        wparts, r = _symmetric_parts(values, weights, vk, wk)
    else:
        wparts = _weight_parts(weights, wk)
        common = [k for k in vk if k in wk]
        r = _cell_sums(_centred(values, vk), degrees(weights, wk), allk, [*common, "cell_id"])
    p = cross_sums(values, weights, vk, wk)
    if not allk:
        out = combine_rows([groups.select("n"), raw, *wparts, p, r])
    else:
        out = groups.select(*allk, "n")
        out = attach(out, raw, vk)
        for part in wparts:
            out = attach(out, part, wk)
        out = attach(out, p, allk)
        out = attach(out, r, allk)
    out = _derive_moments(out)
    zero = F.lit(0.0)
    s0 = F.coalesce("s0", zero)
    pp, wp, q1, q2, qd, p2, dp, r1, r2 = (F.coalesce(c, zero) for c in ("p", "wp", "q1", "q2", "qd", "p2", "dp", "r1", "r2"))
    m = F.col("mean")
    # From the mean of the value rows to the mean over all cells.
    e = F.coalesce(F.try_divide("m1", _f("present")), zero) - m
    some_absent = F.col("present") < F.col("n")
    # Pairs with one or no value row: there z is -m.
    one = -m * (r1 + e * dp - q1 - 2 * e * wp)
    none = m * m * (s0 - dp + wp)
    cross = q2 + e * q1 + e * e * wp + F.when(some_absent, one + none).otherwise(zero)
    return out.select(
        *allk,
        "n",
        "present",
        "m1",
        "m2",
        "m3",
        "m4",
        "mean",
        "sum_z2",
        "sum_z4",
        "vmin",
        "vmax",
        s0.alias("s0"),
        F.coalesce("pairs", F.lit(0)).alias("pairs"),
        F.coalesce("s1", zero).alias("s1"),
        F.coalesce("s2", zero).alias("s2"),
        cross.alias("sum_cross"),
        (qd + F.when(some_absent, r2 - p2).otherwise(zero)).alias("sum_diff2"),
        pp.alias("sum_xx"),
    )


def _statistics(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    n = _f("n")
    s0, s1, s2 = F.col("s0"), F.col("s1"), F.col("s2")
    sz2, sz4 = F.col("sum_z2"), F.col("sum_z4")
    varies = F.col("vmax") > F.col("vmin")
    has_pairs = s0 > 0
    big = F.col("n") >= 4

    morans = F.when(varies & has_pairs, F.try_divide(n * F.col("sum_cross"), s0 * sz2))
    expected = F.when(F.col("n") >= 2, F.try_divide(F.lit(-1.0), n - 1))
    b2 = F.when(varies, F.try_divide(n * sz4, sz2 * sz2))
    b0_i = (n * n - 3 * n + 3) * s1 - n * s2 + 3 * s0 * s0
    b1_i = (n * n - n) * s1 - 2 * n * s2 + 6 * s0 * s0
    var_i_raw = F.try_divide(n * b0_i - b2 * b1_i, (n - 1) * (n - 2) * (n - 3) * s0 * s0) - expected * expected
    var_i = F.when(big & varies & has_pairs & (var_i_raw > 0), var_i_raw)

    geary = F.when(varies & has_pairs, F.try_divide((n - 1) * F.col("sum_diff2"), 2 * s0 * sz2))
    var_c_raw = F.try_divide(
        (n - 1) * s1 * (n * n - 3 * n + 3 - (n - 1) * b2)
        - 0.25 * (n - 1) * s2 * (n * n + 3 * n - 6 - (n * n - n + 2) * b2)
        + s0 * s0 * (n * n - 3 - (n - 1) * (n - 1) * b2),
        n * (n - 2) * (n - 3) * s0 * s0,
    )
    var_c = F.when(big & varies & has_pairs & (var_c_raw > 0), var_c_raw)

    m1, m2, m3, m4 = (_f(c) for c in ("m1", "m2", "m3", "m4"))
    g_den = m1 * m1 - m2
    getis = F.when(g_den != 0, F.try_divide(F.col("sum_xx"), g_den))
    exp_g = F.when(F.col("n") >= 2, F.try_divide(s0, n * (n - 1)))
    bg0 = (n * n - 3 * n + 3) * s1 - n * s2 + 3 * s0 * s0
    bg1 = -((n * n - n) * s1 - 2 * n * s2 + 6 * s0 * s0)
    bg2 = -(2 * n * s1 - (n + 3) * s2 + 6 * s0 * s0)
    bg3 = 4 * (n - 1) * s1 - 2 * (n + 1) * s2 + 8 * s0 * s0
    bg4 = s1 - s2 + s0 * s0
    var_g_raw = F.try_divide(
        bg0 * m2 * m2 + bg1 * m4 + bg2 * m1 * m1 * m2 + bg3 * m1 * m3 + bg4 * m1 * m1 * m1 * m1,
        g_den * g_den * n * (n - 1) * (n - 2) * (n - 3),
    ) - exp_g * exp_g
    var_g = F.when(big & (g_den != 0), var_g_raw)

    def z(stat, mean, var):
        return F.when(var > 0, F.try_divide(stat - mean, F.sqrt(var)))

    return sums.select(
        *keys,
        "n",
        F.col("m1").cast("bigint").alias("points"),
        "s0",
        "s1",
        "s2",
        "pairs",
        "sum_z2",
        "sum_z4",
        "sum_cross",
        morans.alias("morans_i"),
        expected.alias("expected_i"),
        b2.alias("kurtosis"),
        var_i.alias("variance_i"),
        z(morans, expected, var_i).alias("morans_z"),
        geary.alias("gearys_c"),
        var_c.alias("variance_c"),
        z(geary, F.lit(1.0), var_c).alias("gearys_z"),
        getis.alias("getis_g"),
        exp_g.alias("expected_g"),
        var_g.alias("variance_g"),
        z(getis, exp_g, F.when(var_g > 0, var_g)).alias("getis_z"),
    )


def global_statistics(
    values: DataFrame,
    weights: DataFrame,
    groups: DataFrame,
    value_keys: Sequence[str] = (),
    weight_keys: Sequence[str] = (),
    symmetric: bool = False,
) -> DataFrame:
    """Moran's I, Geary's C and Getis-Ord G with their randomisation
    variances and z-scores, one row per row of ``groups``.

    Columns: the keys, ``n``, ``points`` (sum of values), ``s0``, ``s1``,
    ``s2``, ``pairs``, ``sum_z2``, ``sum_z4``, ``sum_cross``, ``morans_i``,
    ``expected_i``, ``kurtosis`` (b2), ``variance_i``, ``morans_z``,
    ``gearys_c``, ``variance_c``, ``gearys_z``, ``getis_g``, ``expected_g``,
    ``variance_g``, ``getis_z``. Variances and z-scores are null for fewer
    than four cells or when the variance is not positive; I and C are null
    for constant values or no pairs; G is null when ``m1^2 = m2``.
    ``symmetric`` asserts ``w_ij = w_ji`` and takes a cheaper plan.
    """
    keys = _keys(value_keys, weight_keys)
    return _statistics(global_sums(values, weights, groups, value_keys, weight_keys, symmetric), keys)


def local_getis_ord(
    values: DataFrame,
    weights: DataFrame,
    targets: DataFrame,
    sizes: DataFrame,
    value_keys: Sequence[str] = (),
) -> DataFrame:
    """Local Gi and Gi* z-scores (Ord and Getis 1995) for each target cell.

    ``targets`` lists ``<value keys>, cell_id`` to report; ``sizes`` gives
    ``<value keys>, n``. For cell i with ``W = sum_j w_ij`` and
    ``S = sum_j w_ij x_j``: Gi* counts i as its own neighbour, with mean and
    population deviation over all cells and ``k = n``; Gi leaves i out, with
    mean and deviation over the other cells and ``k = n - 1``. Then
    ``z = (S - mu W) / (sigma sqrt((k sum_j w_ij^2 - W^2) / (k - 1)))``,
    null when the denominator is 0. Result: keys, ``cell_id``, ``count``,
    ``gi_z``, ``gi_star_z``.
    """
    vk = list(value_keys)
    vm = value_moments(values, sizes, vk)
    xd = values.select(*vk, F.col("cell_id").alias("dst"), _f("value").alias("x_j"))
    w = weights.select("src", "dst", _f("weight").alias("w"))
    per_w = w.groupBy("src").agg(F.sum("w").alias("W"), F.sum(F.col("w") * F.col("w")).alias("Q"))
    per_s = w.join(xd, "dst").groupBy(*vk, "src").agg(F.sum(F.col("w") * F.col("x_j")).alias("S"))
    t = targets.select(*vk, "cell_id")
    t = t.join(values.select(*vk, "cell_id", _f("value").alias("x")), [*vk, "cell_id"], "left")
    t = t.join(per_w.withColumnRenamed("src", "cell_id"), "cell_id", "left")
    t = t.join(per_s.withColumnRenamed("src", "cell_id"), [*vk, "cell_id"], "left")
    t = attach(t, vm.select(*vk, "n", "m1", "mean", "sum_z2"), vk)
    zero = F.lit(0.0)
    n = _f("n")
    x = F.coalesce("x", zero)
    W = F.coalesce("W", zero)
    Q = F.coalesce("Q", zero)
    S = F.coalesce("S", zero)
    mean, sz2 = F.col("mean"), F.col("sum_z2")
    # Gi*: the cell is its own neighbour with weight 1.
    sigma = F.sqrt(F.try_divide(sz2, n))
    star_spread = F.try_divide(n * (Q + 1) - (W + 1) * (W + 1), n - 1)
    star_den = sigma * F.sqrt(star_spread)
    star = F.when((star_den > 0) & (star_spread > 0), F.try_divide(S + x - mean * (W + 1), star_den))
    # Gi: the cell is left out of its neighbourhood, its mean and its spread.
    zi = x - mean
    mu_i = F.try_divide(F.col("m1") - x, n - 1)
    var_i = F.try_divide(sz2 - zi * zi * F.try_divide(n, n - 1), n - 1)
    rel = F.try_divide(sz2, n) * F.lit(1e-12)
    spread = F.try_divide((n - 1) * Q - W * W, n - 2)
    den = F.sqrt(var_i) * F.sqrt(spread)
    gi = F.when((F.col("n") > 2) & (var_i > rel) & (spread > 0), F.try_divide(S - mu_i * W, den))
    return t.select(
        *vk,
        "cell_id",
        x.cast("bigint").alias("count"),
        gi.alias("gi_z"),
        star.alias("gi_star_z"),
    )


def morans_i_pairwise(
    values: DataFrame,
    pairs: DataFrame,
    groups: DataFrame,
    value_keys: Sequence[str] = (),
    weight_keys: Sequence[str] = (),
) -> DataFrame:
    """Moran's I as the first analysis wrote it, kept to reproduce its numbers.

    ``pairs`` has ``<weight keys>, src, dst, kept``: C is all pairs, K the
    kept ones whose two cells both have a value above 0. With N the cells
    (``n`` of ``groups``) and m the mean of ``x_src`` over K:
    ``(N / |C|) * sum_K (x_src - m)(x_dst - m) / sum_K (x_src - m)^2``.
    Null when K is empty or the divisor is 0. Result: keys, ``n``,
    ``c_pairs``, ``k_pairs``, ``morans_i_pairwise``.
    """
    vk, wk = list(value_keys), list(weight_keys)
    common = [k for k in vk if k in wk]
    only_v = [k for k in vk if k not in wk]
    allk = _keys(vk, wk)
    c = pairs.groupBy(*wk).agg(F.count(F.lit(1)).alias("c_pairs"))
    pos = values.where(_f("value") > 0)
    xs = pos.select(*vk, F.col("cell_id").alias("src"), _f("value").alias("xs"))
    xd = pos.select(*vk, F.col("cell_id").alias("dst"), _f("value").alias("xd"))
    k_rows = (
        pairs.where("kept")
        .select(*wk, "src", "dst")
        .join(xs, [*common, "src"])
        .join(xd, [*common, *only_v, "dst"])
    )
    km = k_rows.groupBy(*allk).agg(F.count(F.lit(1)).alias("k_pairs"), F.avg("xs").alias("_m"))
    centred = attach(k_rows, km.select(*allk, "_m"), allk, "inner")
    sums = centred.groupBy(*allk).agg(
        F.sum((F.col("xs") - F.col("_m")) * (F.col("xd") - F.col("_m"))).alias("_num"),
        F.sum(F.pow(F.col("xs") - F.col("_m"), 2)).alias("_den"),
    )
    out = groups.select(*allk, "n")
    out = attach(out, c, wk)
    out = attach(out, km.select(*allk, "k_pairs"), allk)
    out = attach(out, sums, allk)
    value = F.when(
        (F.col("_den") != 0) & (F.col("c_pairs") > 0),
        F.try_divide(_f("n"), _f("c_pairs")) * F.try_divide(F.col("_num"), F.col("_den")),
    )
    return out.select(
        *allk,
        F.col("n").cast("bigint").alias("n"),
        F.coalesce("c_pairs", F.lit(0)).cast("bigint").alias("c_pairs"),
        F.coalesce("k_pairs", F.lit(0)).cast("bigint").alias("k_pairs"),
        value.alias("morans_i_pairwise"),
    )


def permutation_morans(
    values: DataFrame,
    weights: DataFrame,
    observed: DataFrame,
    permutations: int = 999,
    seed: int = 12345,
) -> DataFrame:
    """Pseudo p-value of Moran's I from random permutations of the values.

    ``values`` holds one row per cell (zeros included). In permutation p the
    values are reassigned to the cells in the order of a seeded hash of
    ``(seed, p, cell)``, so a rerun or a retried task gives the same
    arrangement. Each permutation's I needs only its cross sum, since the
    values' moments do not change. ``observed`` is the one-row result of
    :func:`global_statistics`. Result: ``morans_i``, ``permutations``,
    ``p_value = (1 + #{I_p >= I}) / (R + 1)``, null when I is null.
    """
    cells = with_ordered_index(values.select("cell_id", _f("value").alias("value")), ["cell_id"], "slot")
    perm = cells.select(
        F.explode(F.sequence(F.lit(1), F.lit(int(permutations)))).alias("perm"), "cell_id", "value"
    )
    ranks = perm.withColumn(
        "slot",
        F.row_number().over(
            Window.partitionBy("perm").orderBy(
                F.xxhash64(F.lit(int(seed)), "perm", "cell_id"), "cell_id"
            )
        )
        - 1,
    )
    slots = cells.select("slot", F.col("cell_id").alias("target"))
    moved = ranks.join(slots, "slot").select("perm", F.col("target").alias("cell_id"), "value")
    ob = observed.select("morans_i", "s0", "sum_z2", "n")
    mean = values.agg(F.avg(_f("value")).alias("mean"))
    z = attach(moved, mean, []).select("perm", "cell_id", (F.col("value") - F.col("mean")).alias("z"))
    zs = z.select("perm", F.col("cell_id").alias("src"), F.col("z").alias("zs"))
    zd = z.select("perm", F.col("cell_id").alias("dst"), F.col("z").alias("zd"))
    w = weights.select("src", "dst", _f("weight").alias("w"))
    cross = w.join(zs, "src").join(zd, ["perm", "dst"]).groupBy("perm").agg(
        F.sum(F.col("w") * F.col("zs") * F.col("zd")).alias("cross")
    )
    per_perm = attach(cross, ob, [])
    i_p = F.try_divide(_f("n") * F.col("cross"), F.col("s0") * F.col("sum_z2"))
    tol = F.abs(F.col("morans_i")) * F.lit(1e-9)
    hits = per_perm.agg(F.sum(F.when(i_p >= F.col("morans_i") - tol, 1).otherwise(0)).alias("hits"))
    out = attach(ob.select("morans_i"), hits, [])
    return out.select(
        "morans_i",
        F.lit(int(permutations)).cast("bigint").alias("permutations"),
        F.when(
            F.col("morans_i").isNotNull(),
            (F.coalesce("hits", F.lit(0)) + 1).cast("double") / F.lit(float(permutations + 1)),
        ).alias("p_value"),
    )


def local_morans(
    values: DataFrame,
    weights: DataFrame,
    targets: DataFrame,
    sizes: DataFrame,
    value_keys: Sequence[str] = (),
) -> DataFrame:
    """Local Moran's I (Anselin 1995) for each target cell.

    With ``z`` the deviations from the mean over all cells, ``m2 = sum z^2 /
    n`` and ``b2 = n sum z^4 / (sum z^2)^2``: ``I_i = z_i / m2 * sum_j w_ij
    z_j``, ``E[I_i] = -W_i / (n - 1)`` with ``W_i = sum_j w_ij``, and under
    randomisation ``Var[I_i] = W2_i (n - b2) / (n - 1) + (W_i^2 - W2_i)
    (2 b2 - n) / ((n - 1)(n - 2)) - W_i^2 / (n - 1)^2`` with ``W2_i = sum_j
    w_ij^2``. ``quadrant`` is ``high-high``, ``low-low``, ``high-low`` or
    ``low-high`` by the signs of ``z_i`` and its spatial lag. Result: keys,
    ``cell_id``, ``count``, ``local_i``, ``expected_i``, ``variance_i``,
    ``z_score``, ``quadrant``; null when the values are constant or the
    variance is not positive.
    """
    vk = list(value_keys)
    vm = value_moments(values, sizes, vk)
    xd = values.select(*vk, F.col("cell_id").alias("dst"), _f("value").alias("x_j"))
    w = weights.select("src", "dst", _f("weight").alias("w"))
    per_w = w.groupBy("src").agg(F.sum("w").alias("W"), F.sum(F.col("w") * F.col("w")).alias("Q"))
    per_s = w.join(xd, "dst").groupBy(*vk, "src").agg(F.sum(F.col("w") * F.col("x_j")).alias("S"))
    t = targets.select(*vk, "cell_id")
    t = t.join(values.select(*vk, "cell_id", _f("value").alias("x")), [*vk, "cell_id"], "left")
    t = t.join(per_w.withColumnRenamed("src", "cell_id"), "cell_id", "left")
    t = t.join(per_s.withColumnRenamed("src", "cell_id"), [*vk, "cell_id"], "left")
    t = attach(t, vm.select(*vk, "n", "mean", "sum_z2", "sum_z4", "vmin", "vmax"), vk)
    zero = F.lit(0.0)
    n = _f("n")
    x, W, Q, S = (F.coalesce(c, zero) for c in ("x", "W", "Q", "S"))
    varies = F.col("vmax") > F.col("vmin")
    m2 = F.col("sum_z2") / n
    b2 = F.try_divide(n * F.col("sum_z4"), F.col("sum_z2") * F.col("sum_z2"))
    zi = x - F.col("mean")
    lag = S - F.col("mean") * W
    local_i = F.when(varies, F.try_divide(zi, m2) * lag)
    expected = F.when(F.col("n") >= 2, F.try_divide(-W, n - 1))
    var_raw = (
        F.try_divide(Q * (n - b2), n - 1)
        + F.try_divide((W * W - Q) * (2 * b2 - n), (n - 1) * (n - 2))
        - F.try_divide(W * W, (n - 1) * (n - 1))
    )
    var = F.when(varies & (F.col("n") > 2) & (var_raw > 0), var_raw)
    quadrant = (
        F.when(~varies, F.lit(None).cast("string"))
        .when((zi > 0) & (lag > 0), F.lit("high-high"))
        .when((zi < 0) & (lag < 0), F.lit("low-low"))
        .when((zi > 0) & (lag < 0), F.lit("high-low"))
        .when((zi < 0) & (lag > 0), F.lit("low-high"))
        .otherwise(F.lit("none"))
    )
    return t.select(
        *vk,
        "cell_id",
        x.cast("bigint").alias("count"),
        local_i.alias("local_i"),
        expected.alias("expected_i"),
        var.alias("variance_i"),
        F.when(var > 0, F.try_divide(local_i - expected, F.sqrt(var))).alias("z_score"),
        quadrant.alias("quadrant"),
    )
