"""DuckDB SQL stating what each query returns, used by the tests.

The SQL is written independently of the Spark plans: spatial joins are
plain range joins over the cells, statistics follow the formulas over dense
per-cell values, and nothing is bucketed. Tables are views named after the
Parquet tables. Each ``*_SQL`` constant is one complete statement.
"""

from __future__ import annotations

# A coordinate is valid when its trimmed text is a plain decimal number with
# a finite value.
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
EDGE_SPACE_RE = r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$"
KM = "111.139"
CITY = "Казань"
GRID_TABLES = {"region": "cells_region", "city": "cells_city", "fine": "cells_fine"}


def _coord(col: str) -> str:
    t = f"regexp_replace({col}, '{EDGE_SPACE_RE}', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


PARSED = f"""parsed AS (
  SELECT id, address, {_coord('longitude')} AS x, {_coord('latitude')} AS y FROM geocodes),
pts AS (SELECT id, x, y FROM parsed WHERE x IS NOT NULL AND y IS NOT NULL)"""


def cells(grid: str, name: str | None = None) -> str:
    """CTE of one grid's cells with ids, bounds and midpoint centres."""
    name = name or f"c_{grid}"
    table = GRID_TABLES[grid]
    return f"""{name} AS (
  SELECT CAST(row_number() OVER (ORDER BY CAST(minx AS DOUBLE), CAST(miny AS DOUBLE)) - 1 AS BIGINT) AS cell_id,
         CAST(miny AS DOUBLE) AS min_lon, CAST(maxy AS DOUBLE) AS max_lon,
         CAST(minx AS DOUBLE) AS min_lat, CAST(maxx AS DOUBLE) AS max_lat,
         (CAST(miny AS DOUBLE) + CAST(maxy AS DOUBLE)) / 2 AS cx,
         (CAST(minx AS DOUBLE) + CAST(maxx AS DOUBLE)) / 2 AS cy
  FROM {table}),
{name}_box AS (SELECT max(max_lon) AS gx, max(max_lat) AS gy FROM {name})"""


def category_points(links: str, name: str) -> str:
    return f"""{name} AS (
  SELECT c.id, p.x, p.y, c.createddatetime, c.datetime, c.addresstext, c.applicantlocation
  FROM cards c JOIN {links} l ON c.id = l.cardid JOIN pts p ON p.id = c.id)"""


ACC = category_points("card_accidents", "acc")


def placed(points: str, grid: str, name: str, boundary: str = "half_open", extra: str = "") -> str:
    """Range join of points to a grid's cells."""
    c = f"c_{grid}"
    if boundary == "closed":
        cond = "p.x BETWEEN k.min_lon AND k.max_lon AND p.y BETWEEN k.min_lat AND k.max_lat"
    elif boundary == "open":
        cond = "p.x > k.min_lon AND p.x < k.max_lon AND p.y > k.min_lat AND p.y < k.max_lat"
    else:
        cond = (
            "p.x BETWEEN k.min_lon AND k.max_lon AND p.y BETWEEN k.min_lat AND k.max_lat "
            f"AND (p.x < k.max_lon OR k.max_lon = (SELECT gx FROM {c}_box)) "
            f"AND (p.y < k.max_lat OR k.max_lat = (SELECT gy FROM {c}_box))"
        )
    return f"""{name} AS (
  SELECT k.cell_id, p.* {extra} FROM {points} p JOIN {c} k ON {cond})"""


def gap_pairs(grid: str, name: str, radius: float = 0.01, tol: float = 1e-9, metric: str = "planar") -> str:
    """Neighbour pairs by the gap rule, from a range join on widened bounds."""
    c = f"c_{grid}"
    r = radius + tol
    if metric == "haversine":
        dist = (
            "2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.cy - a.cy) / 2), 2) + "
            "cos(radians(a.cy)) * cos(radians(b.cy)) * pow(sin(radians(b.cx - a.cx) / 2), 2))))"
        )
    else:
        dist = f"sqrt((a.cx - b.cx) * (a.cx - b.cx) + (a.cy - b.cy) * (a.cy - b.cy)) * {KM}"
    gl = "greatest(0.0, a.min_lon - b.max_lon, b.min_lon - a.max_lon)"
    gt = "greatest(0.0, a.min_lat - b.max_lat, b.min_lat - a.max_lat)"
    return f"""{name} AS (
  SELECT a.cell_id AS src, b.cell_id AS dst, 1.0 AS weight, {dist} AS distance_km
  FROM {c} a JOIN {c} b
    ON b.max_lon >= a.min_lon - {r!r} AND b.min_lon <= a.max_lon + {r!r}
   AND b.max_lat >= a.min_lat - {r!r} AND b.min_lat <= a.max_lat + {r!r}
  WHERE a.cell_id <> b.cell_id AND sqrt({gl} * {gl} + {gt} * {gt}) <= {r!r})"""


def touching(grid: str, name: str) -> str:
    c = f"c_{grid}"
    return f"""{name} AS (
  SELECT a.cell_id AS src, b.cell_id AS dst, 1.0 AS weight
  FROM {c} a JOIN {c} b
    ON b.max_lon >= a.min_lon AND b.min_lon <= a.max_lon AND b.max_lat >= a.min_lat AND b.min_lat <= a.max_lat
  WHERE a.cell_id <> b.cell_id)"""


def counts(placed_name: str, name: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""{name} AS (SELECT {k}cell_id, count(*) AS cnt FROM {placed_name} GROUP BY ALL)"""


def stats(vals: str, w: str, keys: list[str], name: str = "st") -> str:
    """Global statistics per group over dense values ``keys, cell_id, x``
    and weights ``keys, src, dst, w``; every group must have weights rows or
    come through ``{name}_g``, the groups of the values."""
    k = ", ".join(keys)
    kk = f"{k}, " if keys else ""

    def on(a: str, b: str) -> str:
        return " AND ".join([f"{a}.{x} = {b}.{x}" for x in keys]) or "TRUE"

    return f"""{name}_m AS (
  SELECT {kk}count(*) AS n, avg(x) AS mean, sum(x) AS m1, sum(x*x) AS m2, sum(x*x*x) AS m3, sum(x*x*x*x) AS m4,
         min(x) AS vmin, max(x) AS vmax FROM {vals} GROUP BY ALL),
{name}_z AS (SELECT v.*, v.x - m.mean AS z FROM {vals} v JOIN {name}_m m ON {on('v', 'm')}),
{name}_zs AS (SELECT {kk}sum(z*z) AS sz2, sum(z*z*z*z) AS sz4 FROM {name}_z GROUP BY ALL),
{name}_s0 AS (SELECT {kk}sum(w) AS s0 FROM {w} GROUP BY ALL),
{name}_s1 AS (SELECT {kk}sum(t*t) AS s1 FROM (SELECT {kk}least(src, dst) AS lo, greatest(src, dst) AS hi, sum(w) AS t
              FROM {w} GROUP BY ALL) GROUP BY ALL),
{name}_s2 AS (SELECT {kk}sum(d*d) AS s2 FROM (SELECT {kk}c, sum(w) AS d FROM
              (SELECT {kk}src AS c, w FROM {w} UNION ALL SELECT {kk}dst AS c, w FROM {w}) GROUP BY ALL) GROUP BY ALL),
{name}_cr AS (
  SELECT {', '.join('e.' + x for x in keys) + ', ' if keys else ''}sum(e.w * a.z * b.z) AS sc,
         sum(e.w * (a.x - b.x) * (a.x - b.x)) AS sd, sum(e.w * a.x * b.x) AS sxx
  FROM {w} e JOIN {name}_z a ON {on('a', 'e')} AND a.cell_id = e.src
             JOIN {name}_z b ON {on('b', 'e')} AND b.cell_id = e.dst GROUP BY ALL),
{name}_all AS (
  SELECT m.*, zs.sz2, zs.sz4, coalesce(s0.s0, 0.0) AS s0, coalesce(s1.s1, 0.0) AS s1, coalesce(s2.s2, 0.0) AS s2,
         coalesce(cr.sc, 0.0) AS sc, coalesce(cr.sd, 0.0) AS sd, coalesce(cr.sxx, 0.0) AS sxx, CAST(m.n AS DOUBLE) AS nd
  FROM {name}_m m JOIN {name}_zs zs ON {on('zs', 'm')}
  LEFT JOIN {name}_s0 s0 ON {on('s0', 'm')} LEFT JOIN {name}_s1 s1 ON {on('s1', 'm')}
  LEFT JOIN {name}_s2 s2 ON {on('s2', 'm')} LEFT JOIN {name}_cr cr ON {on('cr', 'm')}),
{name}_f AS (
  SELECT *,
    CASE WHEN vmax > vmin AND s0 > 0 THEN nd * sc / (s0 * sz2) END AS morans_i,
    CASE WHEN n >= 2 THEN -1.0 / (nd - 1) END AS expected_i,
    CASE WHEN vmax > vmin THEN nd * sz4 / (sz2 * sz2) END AS b2,
    CASE WHEN vmax > vmin AND s0 > 0 THEN (nd - 1) * sd / (2 * s0 * sz2) END AS gearys_c,
    CASE WHEN m1 * m1 - m2 <> 0 THEN sxx / (m1 * m1 - m2) END AS getis_g,
    CASE WHEN n >= 2 THEN s0 / (nd * (nd - 1)) END AS expected_g
  FROM {name}_all),
{name}_v AS (
  SELECT *,
    CASE WHEN n >= 4 AND vmax > vmin AND s0 > 0 THEN
      (nd * ((nd*nd - 3*nd + 3) * s1 - nd * s2 + 3 * s0 * s0) - b2 * ((nd*nd - nd) * s1 - 2 * nd * s2 + 6 * s0 * s0))
      / ((nd - 1) * (nd - 2) * (nd - 3) * s0 * s0) - expected_i * expected_i END AS vi,
    CASE WHEN n >= 4 AND vmax > vmin AND s0 > 0 THEN
      ((nd - 1) * s1 * (nd*nd - 3*nd + 3 - (nd - 1) * b2)
       - 0.25 * (nd - 1) * s2 * (nd*nd + 3*nd - 6 - (nd*nd - nd + 2) * b2)
       + s0 * s0 * (nd*nd - 3 - (nd - 1) * (nd - 1) * b2)) / (nd * (nd - 2) * (nd - 3) * s0 * s0) END AS vc,
    CASE WHEN n >= 4 AND m1 * m1 - m2 <> 0 THEN
      (((nd*nd - 3*nd + 3) * s1 - nd * s2 + 3 * s0 * s0) * m2 * m2
       - ((nd*nd - nd) * s1 - 2 * nd * s2 + 6 * s0 * s0) * m4
       - (2 * nd * s1 - (nd + 3) * s2 + 6 * s0 * s0) * m1 * m1 * m2
       + (4 * (nd - 1) * s1 - 2 * (nd + 1) * s2 + 8 * s0 * s0) * m1 * m3
       + (s1 - s2 + s0 * s0) * m1 * m1 * m1 * m1)
      / ((m1 * m1 - m2) * (m1 * m1 - m2) * nd * (nd - 1) * (nd - 2) * (nd - 3)) - expected_g * expected_g END AS vg
  FROM {name}_f),
{name} AS (
  SELECT {kk}n, CAST(m1 AS BIGINT) AS points, s0, s1, s2, sz2 AS sum_z2, sz4 AS sum_z4, sc AS sum_cross,
    morans_i, expected_i, b2 AS kurtosis,
    CASE WHEN vi > 0 THEN vi END AS variance_i,
    CASE WHEN vi > 0 THEN (morans_i - expected_i) / sqrt(vi) END AS morans_z,
    gearys_c, CASE WHEN vc > 0 THEN vc END AS variance_c,
    CASE WHEN vc > 0 THEN (gearys_c - 1) / sqrt(vc) END AS gearys_z,
    getis_g, expected_g, vg AS variance_g,
    CASE WHEN vg > 0 THEN (getis_g - expected_g) / sqrt(vg) END AS getis_z
  FROM {name}_v)"""


def dense(cells_name: str, counts_name: str, name: str) -> str:
    return f"""{name} AS (
  SELECT k.cell_id, CAST(coalesce(n.cnt, 0) AS DOUBLE) AS x FROM {cells_name} k LEFT JOIN {counts_name} n ON n.cell_id = k.cell_id)"""


def local_stats(vals: str, w: str, name: str = "loc") -> str:
    """Gi and Gi* per cell over dense values ``cell_id, x`` and weights."""
    return f"""{name}_g AS (SELECT count(*) AS n, CAST(count(*) AS DOUBLE) AS nd, sum(x) AS sx, avg(x) AS mean FROM {vals}),
{name}_g2 AS (SELECT g.*, (SELECT sum((v.x - g.mean) * (v.x - g.mean)) FROM {vals} v) AS sz2 FROM {name}_g g),
{name}_w AS (SELECT e.src, sum(e.w) AS wi, sum(e.w * e.w) AS qi, sum(e.w * v.x) AS si
             FROM {w} e JOIN {vals} v ON v.cell_id = e.dst GROUP BY e.src),
{name}_t AS (SELECT v.cell_id, v.x, coalesce(a.wi, 0.0) AS wi, coalesce(a.qi, 0.0) AS qi, coalesce(a.si, 0.0) AS si, g.*
             FROM {vals} v LEFT JOIN {name}_w a ON a.src = v.cell_id CROSS JOIN {name}_g2 g),
{name}_u AS (SELECT *,
    sqrt(sz2 / nd) * sqrt((nd * (qi + 1) - (wi + 1) * (wi + 1)) / (nd - 1)) AS den_star,
    (sx - x) / (nd - 1) AS mu_i,
    (sz2 - (x - mean) * (x - mean) * nd / (nd - 1)) / (nd - 1) AS var_i,
    ((nd - 1) * qi - wi * wi) / (nd - 2) AS spread
  FROM {name}_t),
{name} AS (SELECT cell_id, CAST(x AS BIGINT) AS count,
    CASE WHEN n > 2 AND var_i > sz2 / nd * 1e-12 AND spread > 0 THEN (si - mu_i * wi) / (sqrt(var_i) * sqrt(spread)) END AS gi_z,
    CASE WHEN den_star > 0 THEN (si + x - mean * (wi + 1)) / den_star END AS gi_star_z
  FROM {name}_u)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CITY_BASE = [PARSED, cells("city"), ACC, placed("acc", "city", "pic"), counts("pic", "cnt")]
CITY_VALUES = [*CITY_BASE, dense("c_city", "cnt", "vals"), gap_pairs("city", "nb"),
               "w AS (SELECT src, dst, weight AS w FROM nb)"]
CITY_STATS = with_(*CITY_VALUES, stats("vals", "w", []))

PARSE_COORDINATES_SQL = with_(PARSED) + "SELECT id, x, y FROM pts"
GEOCODE_INGEST_SQL = with_(PARSED) + "SELECT id, address, x, y, (x IS NOT NULL AND y IS NOT NULL) AS valid FROM parsed"
GRID_INGEST_SQL = with_(*[cells(g) for g in GRID_TABLES]) + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grid, cell_id, min_lon, max_lon, min_lat, max_lat, cx, cy FROM c_{g}" for g in GRID_TABLES
)
CELL_CENTRES_SQL = with_(*[cells(g) for g in GRID_TABLES]) + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grid, cell_id, cx, cy, max_lon + min_lon / 2 AS cx_as_written, max_lat + min_lat / 2 AS cy_as_written FROM c_{g}"
    for g in GRID_TABLES
)
REGULAR_GRID_SQL = with_(cells("city"), """b AS (SELECT min(min_lon) lo_x, max(max_lon) hi_x, min(min_lat) lo_y, max(max_lat) hi_y FROM c_city),
ij AS (SELECT n, n // 40 AS i, n % 40 AS j FROM range(1600) t(n))""") + """
SELECT CAST(n AS BIGINT) AS cell_id,
  CASE WHEN j = 40 THEN hi_x ELSE lo_x + j * (hi_x - lo_x) / 40 END AS min_lon,
  CASE WHEN j + 1 = 40 THEN hi_x ELSE lo_x + (j + 1) * (hi_x - lo_x) / 40 END AS max_lon,
  CASE WHEN i = 40 THEN hi_y ELSE lo_y + i * (hi_y - lo_y) / 40 END AS min_lat,
  CASE WHEN i + 1 = 40 THEN hi_y ELSE lo_y + (i + 1) * (hi_y - lo_y) / 40 END AS max_lat
FROM ij, b"""
BUFFER_CELLS_SQL = with_(cells("city")) + (
    "SELECT cell_id, min_lon - 0.01 AS min_lon, max_lon + 0.01 AS max_lon, min_lat - 0.01 AS min_lat, "
    "max_lat + 0.01 AS max_lat FROM c_city"
)
EXTENT_SQL = with_(PARSED, ACC, *[cells(g) for g in GRID_TABLES]) + (
    "SELECT 'points' AS layer, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y, count(*) AS rows FROM acc\n"
    + "".join(
        f"UNION ALL SELECT '{g}', min(min_lon), max(max_lon), min(min_lat), max(max_lat), count(*) FROM c_{g}\n"
        for g in GRID_TABLES
    )
)
CITY_FILTER_SQL = f"SELECT id, addresstext FROM cards WHERE contains(addresstext, '{CITY}')"
TRUNCATE_DAY_SQL = "SELECT id, CAST(datetime AS DATE) AS day FROM cards"
JOIN_CATEGORY_SQL = (
    "SELECT a.id AS link_id, c.id, c.createddatetime, c.addresstext FROM card_accidents a JOIN cards c ON c.id = a.cardid"
)
JOIN_GEOCODES_SQL = (
    "SELECT a.id AS link_id, c.id, g.longitude, g.latitude FROM card_accidents a JOIN cards c ON c.id = a.cardid "
    "JOIN geocodes g ON g.id = c.id"
)
LEFT_JOIN_GEOCODES_SQL = (
    "SELECT g.id AS geo_id, c.id AS card_id, c.createddatetime, c.addresstext, c.applicantlocation, g.longitude, "
    "g.latitude FROM geocodes g LEFT JOIN cards c ON c.id = g.id"
)
SEMI_JOIN_CATEGORY_SQL = "SELECT id, datetime FROM cards WHERE id IN (SELECT cardid FROM card_sufferers)"
ACCIDENT_POINTS_SQL = with_(PARSED, ACC) + (
    "SELECT id, x, y, createddatetime, datetime, addresstext, applicantlocation FROM acc"
)
PREVIEW_SQL = with_(PARSED, ACC) + "SELECT id, x, y, addresstext FROM acc ORDER BY id, x, y LIMIT 20"
POINTS_IN_CELLS_SQL = with_(*CITY_BASE) + "SELECT cell_id, id, x, y FROM pic"
POINTS_IN_CELLS_CLOSED_SQL = with_(PARSED, cells("city"), ACC, placed("acc", "city", "pc", "closed")) + (
    "SELECT cell_id, id, x, y FROM pc"
)
POINTS_IN_CELLS_OPEN_SQL = with_(PARSED, cells("city"), ACC, placed("acc", "city", "po", "open")) + (
    "SELECT cell_id, id, x, y FROM po"
)
CELL_COUNTS_SQL = with_(*CITY_BASE) + (
    "SELECT k.cell_id, CAST(coalesce(n.cnt, 0) AS BIGINT) AS count FROM c_city k LEFT JOIN cnt n USING (cell_id)"
)
ALL_POINTS = "allp AS (SELECT p.id, p.x, p.y FROM cards c JOIN pts p ON p.id = c.id)"
CELL_COUNTS_FINE_SQL = with_(PARSED, cells("fine"), ALL_POINTS, placed("allp", "fine", "pf"), counts("pf", "cf")) + (
    "SELECT k.cell_id, CAST(coalesce(n.cnt, 0) AS BIGINT) AS count FROM c_fine k LEFT JOIN cf n USING (cell_id)"
)
CELL_DAILY_COUNTS_SQL = with_(
    PARSED, cells("city"), ACC, placed("acc", "city", "pic")
) + "SELECT cell_id, CAST(datetime AS DATE) AS day, count(*) AS count FROM pic WHERE datetime IS NOT NULL GROUP BY ALL"
CATS = [("accidents", "card_accidents"), ("criminals", "card_criminals"), ("sufferers", "card_sufferers")]
CAT_POINTS = "catp AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS category, p.id, p.x, p.y FROM cards k JOIN {t} l ON k.id = l.cardid JOIN pts p ON p.id = k.id"
    for c, t in CATS
) + ")"
CATEGORY_NAMES = "cats AS (SELECT * FROM (VALUES ('accidents'), ('criminals'), ('sufferers')) t(category))"
CATEGORY_CELL_PROFILE_SQL = with_(
    PARSED, cells("city"), CAT_POINTS, CATEGORY_NAMES, placed("catp", "city", "pc"), counts("pc", "cc", "category")
) + (
    "SELECT k.cell_id, g.category, CAST(coalesce(n.cnt, 0) AS BIGINT) AS count FROM c_city k CROSS JOIN cats g "
    "LEFT JOIN cc n ON n.cell_id = k.cell_id AND n.category = g.category"
)
ROW_COUNTS_SQL = with_(*CITY_BASE, gap_pairs("city", "nb")) + (
    "SELECT (SELECT count(*) FROM acc) AS points, (SELECT count(*) FROM pic) AS in_cells, "
    "(SELECT count(*) FROM nb) AS pairs, (SELECT count(*) FROM nb WHERE distance_km <= 5.0) AS pairs_5km, "
    "(SELECT count(*) FROM c_city) AS cells"
)
CELL_NEIGHBOURS_SQL = with_(cells("city"), gap_pairs("city", "nb")) + "SELECT src, dst, weight, distance_km FROM nb"
CELL_NEIGHBOURS_CIRCLE_SQL = with_(cells("city")) + """SELECT a.cell_id AS src, b.cell_id AS dst, 1.0 AS weight
FROM c_city a, c_city b
WHERE a.cell_id <> b.cell_id AND sqrt(pow(greatest(0.0, b.min_lon - a.cx, a.cx - b.max_lon), 2)
  + pow(greatest(0.0, b.min_lat - a.cy, a.cy - b.max_lat), 2))
  <= sqrt(pow(a.max_lon - a.min_lon, 2) + pow(a.max_lat - a.min_lat, 2)) / 2 + 0.01"""
PAIR_DISTANCE_SQL = with_(cells("city"), gap_pairs("city", "nb")) + (
    "SELECT src, dst, sqrt((a.cx - b.cx) * (a.cx - b.cx) + (a.cy - b.cy) * (a.cy - b.cy)) AS distance_deg "
    "FROM nb JOIN c_city a ON a.cell_id = src JOIN c_city b ON b.cell_id = dst"
)
DISTANCE_KM_SQL = with_(cells("city"), gap_pairs("city", "nb")) + "SELECT src, dst, distance_km FROM nb"
DISTANCE_KM_HAVERSINE_SQL = with_(cells("city"), gap_pairs("city", "nb", metric="haversine")) + (
    "SELECT src, dst, distance_km FROM nb"
)
PAIRS_WITHIN_DISTANCE_SQL = DISTANCE_KM_SQL + " WHERE distance_km <= 5.0"
ALL_PAIRS = f"""ap AS (SELECT a.cell_id AS src, b.cell_id AS dst,
    sqrt((a.cx - b.cx) * (a.cx - b.cx) + (a.cy - b.cy) * (a.cy - b.cy)) * {KM} AS d
  FROM c_city a, c_city b WHERE a.cell_id <> b.cell_id),
bands AS (SELECT src, dst, d AS distance_km, CASE WHEN d > 0 AND d <= 5.0 THEN '0-5' WHEN d > 5.0 AND d <= 10.0 THEN '5-10'
  WHEN d > 10.0 AND d <= 20.0 THEN '10-20' END AS band FROM ap)"""
DISTANCE_BANDS_SQL = with_(cells("city"), ALL_PAIRS) + "SELECT src, dst, distance_km, band FROM bands WHERE band IS NOT NULL"
WEIGHT_TOTALS_SQL = with_(*CITY_VALUES, stats("vals", "w", [])) + "SELECT n, s0, s1, s2, n / s0 AS n_over_s0 FROM st"
EDGE_WEIGHT_SUMMARY_SQL = with_(cells("city"), gap_pairs("city", "nb"), "mm AS (SELECT avg(distance_km) AS mean_km FROM nb)") + (
    "SELECT count(*) AS pairs, any_value(mean_km) AS mean_km, sum((distance_km - mean_km) * (distance_km - mean_km)) AS sum_sq_dev, "
    "sum((distance_km - mean_km) * (distance_km - mean_km)) / count(*) AS var_km FROM nb, mm"
)
PAIR_VALUES_SQL = with_(*CITY_BASE, gap_pairs("city", "nb")) + (
    "SELECT src, dst, distance_km, a.cnt AS count_src, b.cnt AS count_dst FROM nb "
    "JOIN cnt a ON a.cell_id = src JOIN cnt b ON b.cell_id = dst"
)
CENTRE_VALUES_SQL = with_(*CITY_VALUES) + (
    "SELECT cell_id, CAST(x AS BIGINT) AS count, x - avg(x) OVER () AS z FROM vals"
)
MOMENT_SUMS_SQL = CITY_STATS + "SELECT n, sum_z2, sum_z4, sum_cross FROM st"
MORANS_I_SQL = CITY_STATS + "SELECT n, s0, morans_i, expected_i FROM st"
MORANS_EXPECTED_SQL = with_(*[cells(g) for g in GRID_TABLES]) + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grid, count(*) AS n, CASE WHEN count(*) >= 2 THEN -1.0 / (count(*) - 1) END AS expected_i FROM c_{g}"
    for g in GRID_TABLES
)
MORANS_SIGNIFICANCE_SQL = CITY_STATS + "SELECT morans_i, kurtosis, variance_i, morans_z AS z_score FROM st"
GEARYS_C_SQL = CITY_STATS + "SELECT gearys_c, variance_c, gearys_z AS z_score FROM st"
GETIS_ORD_G_SQL = CITY_STATS + "SELECT getis_g AS g, expected_g, variance_g, getis_z AS z_score FROM st"
GETIS_ORD_LOCAL_SQL = with_(*CITY_VALUES, local_stats("vals", "w")) + "SELECT cell_id, count, gi_z, gi_star_z FROM loc"
LOCAL_MORANS_I_SQL = with_(*CITY_VALUES, """lm_g AS (SELECT count(*) AS n, CAST(count(*) AS DOUBLE) AS nd, avg(x) AS mean,
    min(x) AS vmin, max(x) AS vmax FROM vals),
lm_z AS (SELECT v.cell_id, v.x, v.x - g.mean AS z FROM vals v, lm_g g),
lm_m AS (SELECT sum(z * z) / (SELECT nd FROM lm_g) AS m2, (SELECT nd FROM lm_g) * sum(z*z*z*z) / (sum(z*z) * sum(z*z)) AS b2
         FROM lm_z),
lm_w AS (SELECT e.src, sum(e.w) AS wi, sum(e.w * e.w) AS qi, sum(e.w * z.z) AS lag FROM w e JOIN lm_z z ON z.cell_id = e.dst
         GROUP BY e.src),
lm_t AS (SELECT z.cell_id, z.x, z.z, coalesce(a.wi, 0.0) AS wi, coalesce(a.qi, 0.0) AS qi, coalesce(a.lag, 0.0) AS lag,
           g.n, g.nd, g.vmin, g.vmax, m.m2, m.b2
         FROM lm_z z LEFT JOIN lm_w a ON a.src = z.cell_id, lm_g g, lm_m m),
lm AS (SELECT *, CASE WHEN vmax > vmin THEN z / m2 * lag END AS li, -wi / (nd - 1) AS ei,
    qi * (nd - b2) / (nd - 1) + (wi * wi - qi) * (2 * b2 - nd) / ((nd - 1) * (nd - 2)) - wi * wi / ((nd - 1) * (nd - 1)) AS vr
  FROM lm_t)""") + """SELECT cell_id, CAST(x AS BIGINT) AS count, li AS local_i, ei AS expected_i,
  CASE WHEN vmax > vmin AND vr > 0 THEN vr END AS variance_i,
  CASE WHEN vmax > vmin AND vr > 0 THEN (li - ei) / sqrt(vr) END AS z_score,
  CASE WHEN NOT vmax > vmin THEN NULL WHEN z > 0 AND lag > 0 THEN 'high-high' WHEN z < 0 AND lag < 0 THEN 'low-low'
       WHEN z > 0 AND lag < 0 THEN 'high-low' WHEN z < 0 AND lag > 0 THEN 'low-high' ELSE 'none' END AS quadrant
FROM lm"""
ROW_STANDARDISED_MORANS_SQL = with_(
    *CITY_VALUES[:-1],
    "k AS (SELECT src, count(*) AS kk FROM nb GROUP BY src)",
    "w AS (SELECT nb.src, dst, 1.0 / kk AS w FROM nb JOIN k USING (src))",
    stats("vals", "w", []),
) + "SELECT s0, morans_i, expected_i, variance_i, morans_z AS z_score FROM st"
MORANS_I_PAIRWISE_SQL = with_(*CITY_BASE, gap_pairs("city", "nb"), """kp AS (
  SELECT a.cnt AS xs, b.cnt AS xd FROM nb JOIN cnt a ON a.cell_id = src JOIN cnt b ON b.cell_id = dst
  WHERE distance_km <= 5.0),
km AS (SELECT count(*) AS k_pairs, avg(xs) AS m FROM kp),
ks AS (SELECT sum((xs - m) * (xd - m)) AS num, sum((xs - m) * (xs - m)) AS den FROM kp, km)""") + """
SELECT (SELECT count(*) FROM c_city) AS n, (SELECT count(*) FROM nb) AS c_pairs, k_pairs,
  CASE WHEN den <> 0 THEN CAST((SELECT count(*) FROM c_city) AS DOUBLE) / (SELECT count(*) FROM nb) * num / den END
    AS morans_i_pairwise
FROM km, ks"""
BAND_NAMES = "bn AS (SELECT * FROM (VALUES ('0-5'), ('5-10'), ('10-20')) t(band))"
MORANS_BY_BAND_SQL = with_(
    *CITY_BASE,
    dense("c_city", "cnt", "vals1"),
    ALL_PAIRS,
    BAND_NAMES,
    "vals AS (SELECT bn.band, v.* FROM bn CROSS JOIN vals1 v)",
    "w AS (SELECT band, src, dst, 1.0 AS w FROM bands WHERE band IS NOT NULL)",
    stats("vals", "w", ["band"]),
) + "SELECT band, s0, morans_i, expected_i, morans_z AS z_score FROM st"
HOT_SPOT_MAP_SQL = with_(
    PARSED, cells("fine"), ALL_POINTS, placed("allp", "fine", "pf"), counts("pf", "cf"), dense("c_fine", "cf", "vals"),
    touching("fine", "tw"), "w AS (SELECT src, dst, weight AS w FROM tw)", local_stats("vals", "w"),
) + """SELECT cell_id, count, gi_star_z, CASE WHEN gi_star_z IS NULL THEN NULL WHEN gi_star_z > 1.96 THEN 'hot'
  WHEN gi_star_z < -1.96 THEN 'cold' ELSE 'none' END AS spot FROM loc"""
MONTHLY_MORANS_I_SQL = with_(
    PARSED, cells("city"), ACC, placed("acc", "city", "pic"),
    "months AS (SELECT DISTINCT date_trunc('month', CAST(datetime AS DATE)) AS month FROM acc WHERE datetime IS NOT NULL)",
    "mc AS (SELECT date_trunc('month', CAST(datetime AS DATE)) AS month, cell_id, count(*) AS cnt FROM pic "
    "WHERE datetime IS NOT NULL GROUP BY ALL)",
    "vals AS (SELECT m.month, k.cell_id, CAST(coalesce(mc.cnt, 0) AS DOUBLE) AS x FROM months m CROSS JOIN c_city k "
    "LEFT JOIN mc ON mc.month = m.month AND mc.cell_id = k.cell_id)",
    gap_pairs("city", "nb"),
    "w AS (SELECT m.month, src, dst, weight AS w FROM months m CROSS JOIN nb)",
    stats("vals", "w", ["month"]),
) + "SELECT CAST(month AS DATE) AS month, points, morans_i, morans_z AS z_score FROM st"


def _grid_values(points: str, grids, keys_select: str = "", keys_group: str = "", cross_keys: str = "") -> list[str]:
    """Dense per-grid counts ``grid, <keys>, cell_id, x`` of the points."""
    ctes = []
    parts = []
    for g in grids:
        ctes.append(placed(points, g, f"pl_{g}"))
        parts.append(f"SELECT '{g}' AS grid, {keys_select}cell_id FROM pl_{g}")
    ctes.append("plall AS (" + " UNION ALL ".join(parts) + ")")
    ctes.append(f"gcnt AS (SELECT grid, {keys_group}cell_id, count(*) AS cnt FROM plall GROUP BY ALL)")
    cells_all = " UNION ALL ".join(f"SELECT '{g}' AS grid, cell_id FROM c_{g}" for g in grids)
    ctes.append(f"call AS ({cells_all})")
    return ctes


MULTI_GRID_MORANS_SQL = with_(
    PARSED, *[cells(g) for g in GRID_TABLES], ACC, *_grid_values("acc", GRID_TABLES),
    "vals AS (SELECT k.grid, k.cell_id, CAST(coalesce(n.cnt, 0) AS DOUBLE) AS x FROM call k "
    "LEFT JOIN gcnt n ON n.grid = k.grid AND n.cell_id = k.cell_id)",
    *[touching(g, f"t_{g}") for g in GRID_TABLES],
    "w AS (" + " UNION ALL ".join(f"SELECT '{g}' AS grid, src, dst, weight AS w FROM t_{g}" for g in GRID_TABLES) + ")",
    stats("vals", "w", ["grid"]),
) + "SELECT grid, n, s0, morans_i, expected_i, morans_z AS z_score FROM st"


def _pairwise(vals: str, pairs: str, keys: list[str], name: str = "pw") -> str:
    """The pairwise formula per group: ``pairs`` has keys, src, dst, kept."""
    kk = "".join(f"{k}, " for k in keys)

    def on(a: str, b: str) -> str:
        return "".join(f" AND {a}.{k} = {b}.{k}" for k in keys)

    return f"""{name}_c AS (SELECT {kk}count(*) AS c_pairs FROM {pairs} GROUP BY ALL),
{name}_k AS (SELECT {''.join('p.' + k + ', ' for k in keys)}a.x AS xs, b.x AS xd FROM {pairs} p
  JOIN {vals} a ON a.cell_id = p.src{on('a', 'p')} JOIN {vals} b ON b.cell_id = p.dst{on('b', 'p')}
  WHERE p.kept AND a.x > 0 AND b.x > 0),
{name}_m AS (SELECT {kk}count(*) AS k_pairs, avg(xs) AS m FROM {name}_k GROUP BY ALL),
{name}_s AS (SELECT {''.join('k.' + k + ', ' for k in keys)}sum((xs - m) * (xd - m)) AS num, sum((xs - m) * (xs - m)) AS den
  FROM {name}_k k JOIN {name}_m m ON TRUE{on('k', 'm')} GROUP BY ALL)"""


INCIDENT_CLUSTERING_SQL = with_(
    PARSED, *[cells(g) for g in GRID_TABLES], ACC, *_grid_values("acc", GRID_TABLES),
    "vals AS (SELECT k.grid, k.cell_id, CAST(coalesce(n.cnt, 0) AS DOUBLE) AS x FROM call k "
    "LEFT JOIN gcnt n ON n.grid = k.grid AND n.cell_id = k.cell_id)",
    *[gap_pairs(g, f"g_{g}") for g in GRID_TABLES],
    "pairs AS (" + " UNION ALL ".join(
        f"SELECT '{g}' AS grid, src, dst, distance_km <= 5.0 AS kept FROM g_{g}" for g in GRID_TABLES
    ) + ")",
    "w AS (SELECT grid, src, dst, 1.0 AS w FROM pairs WHERE kept)",
    stats("vals", "w", ["grid"]),
    _pairwise("vals", "pairs", ["grid"]),
) + """SELECT st.grid, st.n, st.points, st.s0, st.morans_i, st.expected_i, st.variance_i, st.morans_z AS z_score,
  CASE WHEN s.den <> 0 AND c.c_pairs > 0 THEN CAST(st.n AS DOUBLE) / c.c_pairs * s.num / s.den END AS morans_i_pairwise
FROM st LEFT JOIN pw_c c ON c.grid = st.grid LEFT JOIN pw_s s ON s.grid = st.grid"""
CLUSTERING_BY_CATEGORY_SQL = with_(
    PARSED, cells("city"), CAT_POINTS, CATEGORY_NAMES, placed("catp", "city", "pc"), counts("pc", "cc", "category"),
    "vals AS (SELECT g.category, k.cell_id, CAST(coalesce(n.cnt, 0) AS DOUBLE) AS x FROM cats g CROSS JOIN c_city k "
    "LEFT JOIN cc n ON n.cell_id = k.cell_id AND n.category = g.category)",
    gap_pairs("city", "nb"),
    "pairs AS (SELECT g.category, src, dst, distance_km <= 5.0 AS kept FROM cats g CROSS JOIN nb)",
    "w AS (SELECT category, src, dst, 1.0 AS w FROM pairs WHERE kept)",
    stats("vals", "w", ["category"]),
    _pairwise("vals", "pairs", ["category"]),
) + """SELECT st.category, st.n, st.points, st.s0, st.morans_i, st.expected_i, st.variance_i, st.morans_z AS z_score,
  CASE WHEN s.den <> 0 AND c.c_pairs > 0 THEN CAST(st.n AS DOUBLE) / c.c_pairs * s.num / s.den END AS morans_i_pairwise
FROM st LEFT JOIN pw_c c ON c.category = st.category LEFT JOIN pw_s s ON s.category = st.category"""
HAVERSINE_CLUSTERING_SQL = with_(
    *CITY_BASE, dense("c_city", "cnt", "vals"), gap_pairs("city", "nb", metric="haversine"),
    "pairs AS (SELECT src, dst, distance_km <= 5.0 AS kept FROM nb)",
    "w AS (SELECT src, dst, 1.0 AS w FROM pairs WHERE kept)",
    stats("vals", "w", []),
    _pairwise("vals", "pairs", []),
) + """SELECT st.n, st.points, st.s0, st.morans_i, st.expected_i, st.variance_i, st.morans_z AS z_score,
  CASE WHEN s.den <> 0 AND c.c_pairs > 0 THEN CAST(st.n AS DOUBLE) / c.c_pairs * s.num / s.den END AS morans_i_pairwise
FROM st LEFT JOIN pw_c c ON TRUE LEFT JOIN pw_s s ON TRUE"""
def _report_sql() -> str:
    ctes = [
        PARSED,
        *[cells(g) for g in GRID_TABLES],
        CAT_POINTS,
        *_grid_values("catp", GRID_TABLES, "category, ", "category, "),
        *[touching(g, f"t_{g}") for g in GRID_TABLES],
        "w AS (" + " UNION ALL ".join(f"SELECT '{g}' AS grid, src, dst, weight AS w FROM t_{g}" for g in GRID_TABLES) + ")",
    ]
    selects = []
    for c, _ in CATS:
        ctes.append(
            f"vals_{c} AS (SELECT k.grid, k.cell_id, CAST(coalesce(n.cnt, 0) AS DOUBLE) AS x FROM call k "
            f"LEFT JOIN gcnt n ON n.grid = k.grid AND n.cell_id = k.cell_id AND n.category = '{c}')"
        )
        ctes.append(stats(f"vals_{c}", "w", ["grid"], name=f"st_{c}"))
        selects.append(
            f"SELECT '{c}' AS category, grid, n, points, s0, morans_i, morans_z, gearys_c, gearys_z, getis_g, getis_z "
            f"FROM st_{c}"
        )
    return with_(*ctes) + "\nUNION ALL\n".join(selects)


CLUSTERING_REPORT_SQL = _report_sql()
GEOCODE_QUALITY_REPORT_SQL = with_(
    PARSED, cells("city"), placed("pts", "city", "pc"),
    "links AS (" + " UNION ALL ".join(f"SELECT '{c}' AS category, cardid FROM {t}" for c, t in CATS) + ")",
    "lk AS (SELECT DISTINCT l.category, l.cardid AS id FROM links l JOIN cards c ON c.id = l.cardid)",
    CATEGORY_NAMES,
) + """SELECT g.category,
  (SELECT count(*) FROM lk WHERE lk.category = g.category) AS linked,
  (SELECT count(*) FROM lk WHERE lk.category = g.category AND id IN (SELECT id FROM geocodes)) AS geocoded,
  (SELECT count(*) FROM lk WHERE lk.category = g.category AND id IN (SELECT id FROM pts)) AS valid,
  (SELECT count(*) FROM lk WHERE lk.category = g.category AND id IN (SELECT id FROM pc)) AS in_city
FROM cats g"""
CITY_SUFFERERS = f"""sc AS (SELECT * FROM cards WHERE id IN (SELECT cardid FROM card_sufferers)
  AND contains(addresstext, '{CITY}'))"""
SUFFERER_DAILY_COUNTS_SQL = with_(CITY_SUFFERERS) + (
    "SELECT CAST(datetime AS DATE) AS day, CAST(count(id) AS DOUBLE) AS count FROM sc GROUP BY ALL"
)
SUFFERER_INCIDENT_LISTING_SQL = with_(CITY_SUFFERERS) + (
    "SELECT id, addresscode, addresstext, CAST(datetime AS DATE) AS day FROM sc ORDER BY id"
)

# Query name to SQL, for the queries whose result SQL can state.
CARD_LOCATIONS_SQL = f"""WITH {PARSED}, {cells('region')},
area AS (SELECT min(min_lon) AS x0, max(max_lon) AS x1, min(min_lat) AS y0, max(max_lat) AS y1 FROM c_region),
ranked AS (SELECT id, x, y, row_number() OVER (PARTITION BY id ORDER BY x, y) AS k
  FROM pts, area WHERE x BETWEEN x0 AND x1 AND y BETWEEN y0 AND y1),
said AS (SELECT id, string_split(applicantlocation, ',')[2] AS lon, string_split(applicantlocation, ',')[1] AS lat
  FROM cards WHERE len(string_split(applicantlocation, ',')) = 2),
callers AS (SELECT id, {_coord('lon')} AS x, {_coord('lat')} AS y FROM said),
near AS (SELECT id, x, y FROM callers, area WHERE x BETWEEN x0 AND x1 AND y BETWEEN y0 AND y1)
SELECT c.id, coalesce(g.x, n.x) AS x, coalesce(g.y, n.y) AS y,
  CASE WHEN g.id IS NOT NULL THEN 'geocode' WHEN n.id IS NOT NULL THEN 'caller' END AS source
FROM cards c LEFT JOIN ranked g ON g.id = c.id AND g.k = 1 LEFT JOIN near n ON n.id = c.id"""

DAILY_COUNTS_NOWCAST_SQL = """
WITH latest AS (SELECT max(CAST(createddatetime AS DATE)) AS l FROM cards),
delays AS (
    SELECT CAST(datetime AS DATE) AS day, greatest(CAST(createddatetime AS DATE) - CAST(datetime AS DATE), 0) AS delay
    FROM cards
    WHERE datetime IS NOT NULL AND contains(addresstext, 'Казань') AND id IN (SELECT cardid FROM card_sufferers)
),
recent AS (SELECT l, l - CAST(i AS INTEGER) AS day, i AS passed FROM latest, range(21) AS r(i)),
found AS (
    SELECT day,
        (SELECT count(*) FROM delays d WHERE d.day = r.day) AS known,
        (SELECT count(*) FILTER (delay <= passed) / nullif(count(*), 0)::DOUBLE FROM delays d WHERE d.day <= l - 21) AS share
    FROM recent r
)
SELECT day, known, share, known / nullif(share, 0) AS expected FROM found
"""

QUERIES = {
    "card_locations": CARD_LOCATIONS_SQL,
    "parse_coordinates": PARSE_COORDINATES_SQL,
    "geocode_ingest": GEOCODE_INGEST_SQL,
    "grid_ingest": GRID_INGEST_SQL,
    "cell_centres": CELL_CENTRES_SQL,
    "regular_grid": REGULAR_GRID_SQL,
    "buffer_cells": BUFFER_CELLS_SQL,
    "extent": EXTENT_SQL,
    "city_filter": CITY_FILTER_SQL,
    "truncate_day": TRUNCATE_DAY_SQL,
    "join_category": JOIN_CATEGORY_SQL,
    "join_geocodes": JOIN_GEOCODES_SQL,
    "left_join_geocodes": LEFT_JOIN_GEOCODES_SQL,
    "semi_join_category": SEMI_JOIN_CATEGORY_SQL,
    "accident_points": ACCIDENT_POINTS_SQL,
    "preview": PREVIEW_SQL,
    "points_in_cells": POINTS_IN_CELLS_SQL,
    "points_in_cells_closed": POINTS_IN_CELLS_CLOSED_SQL,
    "points_in_cells_open": POINTS_IN_CELLS_OPEN_SQL,
    "cell_counts": CELL_COUNTS_SQL,
    "cell_counts_fine": CELL_COUNTS_FINE_SQL,
    "cell_daily_counts": CELL_DAILY_COUNTS_SQL,
    "category_cell_profile": CATEGORY_CELL_PROFILE_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "cell_neighbours": CELL_NEIGHBOURS_SQL,
    "cell_neighbours_circle": CELL_NEIGHBOURS_CIRCLE_SQL,
    "pair_distance": PAIR_DISTANCE_SQL,
    "distance_km": DISTANCE_KM_SQL,
    "distance_km_haversine": DISTANCE_KM_HAVERSINE_SQL,
    "pairs_within_distance": PAIRS_WITHIN_DISTANCE_SQL,
    "distance_bands": DISTANCE_BANDS_SQL,
    "weight_totals": WEIGHT_TOTALS_SQL,
    "edge_weight_summary": EDGE_WEIGHT_SUMMARY_SQL,
    "pair_values": PAIR_VALUES_SQL,
    "centre_values": CENTRE_VALUES_SQL,
    "moment_sums": MOMENT_SUMS_SQL,
    "morans_i": MORANS_I_SQL,
    "morans_expected": MORANS_EXPECTED_SQL,
    "morans_significance": MORANS_SIGNIFICANCE_SQL,
    "morans_i_pairwise": MORANS_I_PAIRWISE_SQL,
    "morans_by_band": MORANS_BY_BAND_SQL,
    "getis_ord_g": GETIS_ORD_G_SQL,
    "getis_ord_local": GETIS_ORD_LOCAL_SQL,
    "gearys_c": GEARYS_C_SQL,
    "row_standardised_morans": ROW_STANDARDISED_MORANS_SQL,
    "local_morans_i": LOCAL_MORANS_I_SQL,
    "hot_spot_map": HOT_SPOT_MAP_SQL,
    "monthly_morans_i": MONTHLY_MORANS_I_SQL,
    "multi_grid_morans": MULTI_GRID_MORANS_SQL,
    "incident_clustering": INCIDENT_CLUSTERING_SQL,
    "clustering_by_category": CLUSTERING_BY_CATEGORY_SQL,
    "haversine_clustering": HAVERSINE_CLUSTERING_SQL,
    "clustering_report": CLUSTERING_REPORT_SQL,
    "geocode_quality_report": GEOCODE_QUALITY_REPORT_SQL,
    "sufferer_daily_counts": SUFFERER_DAILY_COUNTS_SQL,
    "daily_counts_nowcast": DAILY_COUNTS_NOWCAST_SQL,
    "sufferer_incident_listing": SUFFERER_INCIDENT_LISTING_SQL,
    "streaming_cell_counts": CELL_COUNTS_SQL,
    "streaming_daily_counts": SUFFERER_DAILY_COUNTS_SQL,
    "streaming_geocode_ingest": GEOCODE_INGEST_SQL,
}
