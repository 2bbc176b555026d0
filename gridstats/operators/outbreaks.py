"""Where and when more incidents happen together than usual."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstats.session import materialize


def scan_zones(cells: DataFrame, weights: DataFrame) -> DataFrame:
    """``cell_id, zone_cells, member``: each cell alone, and with its neighbours if it has any."""
    alone = cells.select("cell_id", F.col("cell_id").alias("member"))
    around = weights.select(F.col("src").alias("cell_id"), F.col("dst").alias("member"))
    wide = around.unionByName(alone.join(around, "cell_id", "left_semi"))
    sizes = wide.groupBy("cell_id").agg(F.count("*").alias("zone_cells"))
    return alone.withColumn("zone_cells", F.lit(1).cast("long")).unionByName(wide.join(sizes, "cell_id"))


def shuffled_counts(placed: DataFrame, permutations: int, seed: int = 0) -> DataFrame:
    """``run, cell_id, t, n``: incidents per cell and day as they are (run 0), and after each of ``permutations`` shuffles of their days.

    ``placed`` has ``cell_id, t``, a row per incident. A shuffle leaves every
    cell and every day its number of incidents, and which of them meet is
    chance. So each cell in turn draws its incidents from the days that are
    left, and no incident is copied for a shuffle. A task holds the totals of
    cells and days. Up to a billion incidents can be drawn from.
    """
    counts = materialize(placed.groupBy("cell_id", "t").agg(F.count("*").alias("n")))

    def totals(key: str) -> DataFrame:
        sums = counts.groupBy(key).agg(F.sum("n").alias("n"))
        return F.broadcast(sums.agg(F.sort_array(F.collect_list(F.struct(key, "n"))).alias(key)))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                rng, left = np.random.default_rng([seed, r.run]), np.array(r.on_day)
                for part in np.array_split(np.arange(len(r.cells)), len(r.cells) // 1000 + 1):
                    drawn = np.zeros((len(part), len(left)), dtype="int64")
                    for row, size in zip(drawn, r.in_cell[part]):
                        row[:] = rng.multivariate_hypergeometric(left, size, method="marginals")
                        left -= row
                    cell, day = np.nonzero(drawn)
                    yield pd.DataFrame({"run": r.run, "cell_id": r.cells[part][cell], "t": r.days[day], "n": drawn[cell, day]})

    runs = counts.sparkSession.range(1, permutations + 1).crossJoin(totals("cell_id")).crossJoin(totals("t")).where(F.size("t") > 0)
    runs = runs.selectExpr("int(id) AS run", "cell_id.cell_id AS cells", "cell_id.n AS in_cell", "t.t AS days", "t.n AS on_day")
    dealt = runs.mapInPandas(draw, "run int, cell_id long, t int, n long")
    return counts.select(F.lit(0).alias("run"), "cell_id", "t", "n").unionByName(dealt)


def _strongest(days: dict[str, np.ndarray], n: int, max_days: int) -> tuple[int, int, int, float, float]:
    """``start, days, observed, expected, llr`` of a zone's best window; ``llr`` is 0 where nothing exceeds the expected.

    ``days`` has the zone's days with incidents in order. Windows start and end
    on these: a longer one without more incidents expects as many or more.
    """
    t, held = days["t"], np.cumsum(days["n"])
    end = np.arange(len(t)) + np.arange(min(max_days, len(t)))[:, None]
    start = np.broadcast_to(np.arange(len(t)), end.shape)[end < len(t)]
    end = end[end < len(t)]
    o = held[end] - held[start] + days["n"][start]
    e = held[-1] * (days["until"][end] - days["before"][start]) / n
    fits = (t[end] - t[start] < max_days) & (o > e)
    start, end, o, e = start[fits], end[fits], o[fits], e[fits]
    # Where a window holds all incidents, none are left outside it.
    outside = np.where(o < n, n - o, 1)
    llr = np.round(o * np.log(o / e) + np.where(o < n, outside * np.log(outside / (n - e)), 0.0), 9)
    if not len(llr) or llr.max() <= 0:
        return 0, 0, 0, 0.0, 0.0
    length = t[end] - t[start] + 1
    best = min(np.flatnonzero(llr == llr.max()), key=lambda i: (length[i], start[i]))
    return t[start[best]], length[best], o[best], e[best], llr[best]


def _best_windows(counts: DataFrame, n: int, max_days: int) -> DataFrame:
    """``run, cell_id, zone_cells, start, days, observed, expected, llr``: each zone's strongest window, if any."""

    @F.pandas_udf("start int, days int, observed long, expected double, llr double")
    def strongest(t: pd.Series, n_on: pd.Series, before: pd.Series, until: pd.Series) -> pd.DataFrame:
        zones = zip(t, n_on, before, until)
        found = [_strongest(dict(zip(("t", "n", "before", "until"), z)), n, max_days) for z in zones]
        return pd.DataFrame(found, columns=["start", "days", "observed", "expected", "llr"])

    zone = ["run", "cell_id", "zone_cells"]
    days = counts.groupBy(*zone).agg(F.sort_array(F.collect_list(F.struct("t", "n", "before", "until"))).alias("d"))
    best = days.select(*zone, strongest("d.t", "d.n", "d.before", "d.until").alias("best")).select(*zone, "best.*")
    return best.withColumn("llr", F.round("llr", 9)).where("llr > 0")


def outbreaks(arranged: DataFrame, cells: DataFrame, weights: DataFrame, *, held: str | None = None, max_days: int = 28) -> DataFrame:
    """The strongest outbreak of each cell, by Kulldorff's space-time permutation scan (2005).

    ``arranged`` has ``run, cell_id, t``, a row per incident and arrangement:
    run 0 is what happened, the others have the same days dealt out at random.
    With ``held`` a row stands for that many incidents.
    An outbreak lies in a cell or a cell with its neighbours and lasts up to
    ``max_days``. One row per cell: ``cell_id, zone_cells, start_day, end_day,
    observed, expected, llr, p_value``. ``p_value`` is the share of arrangements
    whose strongest outbreak anywhere is at least as strong. Among equals the
    shortest outbreak counts, then the earliest, then the smaller zone. A cell
    where nothing exceeds the expected has ``llr`` 0, ``p_value`` 1 and nulls.

    Incidents are counted per cell and day first; windows are made of these
    counts, so their number depends on cells and days.
    """
    counts = materialize(arranged.groupBy("run", F.col("cell_id").alias("member"), "t").agg(F.sum(F.lit(1) if held is None else held).alias("n")))
    per_day = counts.where("run = 0").groupBy("t").agg(F.sum("n").alias("on_day"))
    # One row per calendar day, so a single task can add them up.
    until = F.sum("on_day").over(Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    per_day = per_day.select("t", until.alias("until"), (until - F.col("on_day")).alias("before"))
    n = counts.where("run = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    in_zones = counts.join(scan_zones(cells, weights), "member").groupBy("run", "cell_id", "zone_cells", "t").agg(F.sum("n").alias("n"))
    in_zones = materialize(in_zones.join(per_day, "t"))
    windows = materialize(_best_windows(in_zones, n, max_days))
    chance = windows.where("run > 0").groupBy("run").agg(F.max("llr").alias("llr"))
    runs = counts.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]

    order = F.struct("llr", -F.col("days"), -F.col("start"), -F.col("zone_cells"))
    whole = F.struct("zone_cells", "start", "days", "observed", "expected", "llr")
    best = windows.where("run = 0").groupBy("cell_id").agg(F.max_by(whole, order).alias("best"))
    strongest = F.array(*[F.lit(r.llr) for r in chance.collect()]).cast("array<double>")
    found = cells.select("cell_id").join(best, "cell_id", "left").select("cell_id", "best.*")
    reached = F.size(F.filter(strongest, lambda c: c >= F.col("llr")))
    start = F.col("start").cast("int")
    return found.select(
        "cell_id",
        "zone_cells",
        F.date_from_unix_date(start).alias("start_day"),
        F.date_from_unix_date((start + F.col("days") - 1).cast("int")).alias("end_day"),
        "observed",
        "expected",
        F.coalesce("llr", F.lit(0.0)).alias("llr"),
        F.when(F.col("llr").isNull(), 1.0).otherwise((reached + 1) / F.lit(runs + 1.0)).alias("p_value"),
    )
