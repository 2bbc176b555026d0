"""Streaming jobs end equal to their batch results and survive restarts."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridstats.plans.common import Tables, counts_in, dense_counts
from gridstats.plans.daily import sufferer_daily_counts
from gridstats.streaming.cell_counts import card_cells, count_stream, read_cell_counts, start_cell_counts
from gridstats.streaming.common import TABLE_BATCHES, file_stream, run_available, table_stream
from gridstats.streaming.daily_counts import daily_stream, start_daily_counts
from gridstats.streaming.geocode_ingest import read_ingested, start_geocode_ingest
from gridstats.streaming.hot_spots import entry_day_counts


def _split_cards(folder, landing, parts):
    """Write the cards as ``parts`` files in order of entry time."""
    table = pq.read_table(f"{folder}/cards.parquet").sort_by("createddatetime")
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"cards-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def test_cell_counts_survive_restart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, folder)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    chunks = _split_cards(folder, landing, 3)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        stream = file_stream(spark, landing, t.cards.schema, glob="cards-*.parquet")
        counts = count_stream(stream, card_cells(t.links("accidents"), t.points, t.layer("city")))
        run_available(start_cell_counts(counts, out, ckpt))

    for path, table in chunks[:2]:
        pq.write_table(table, path)
    run()
    partial = read_cell_counts(spark, out, t.grid("city")).agg(F.sum("count")).first()[0]
    pq.write_table(chunks[2][1], chunks[2][0])
    run()
    run()
    got = sorted(read_cell_counts(spark, out, t.grid("city")).collect())
    want = sorted(dense_counts(t.grid("city"), counts_in(t.category_points("accidents").select("id", "x", "y"), [t.layer("city")])).collect())
    assert got == want
    assert 0 < partial < sum(r["count"] for r in want)


def test_daily_counts_revise_days_after_restart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, folder)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    chunks = _split_cards(folder, landing, 4)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, (path, table) in enumerate(chunks):
        pq.write_table(table, path)
        stream = file_stream(spark, landing, t.cards.schema, glob="cards-*.parquet")
        run_available(start_daily_counts(daily_stream(stream, t.links("sufferers")), out, ckpt))
    got = sorted(spark.read.parquet(out).collect(), key=lambda r: (r.day is None, r.day))
    want = sorted(sufferer_daily_counts(spark, folder).collect(), key=lambda r: (r.day is None, r.day))
    assert got == want


def test_geocode_files_ingested_once(spark, data_dir, scratch):
    # Geocoder rows below are made up for the test.
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    header = "id,address,translated_address,longitude,latitude\n"
    files = [
        ["1,Казань,Kazan,49.1,55.8", "2,Казань,Kazan,NaN,55.8"],
        ["3,Казань,Kazan,\"49,1\",55.8", "3,Казань,Kazan,49.2,55.7"],
        ["4,Казань,Kazan, 49.3 ,55.6"],
    ]
    points, quarantine, ckpt = (os.path.join(scratch, n) for n in ("points", "quarantine", "ckpt"))
    for i, rows in enumerate(files):
        with open(os.path.join(landing, f"geo-{i}.csv"), "w", encoding="utf-8") as f:
            f.write(header + "\n".join(rows) + "\n")
        if i == 0:
            continue
        run_available(start_geocode_ingest(spark, landing, points, quarantine, ckpt))
    run_available(start_geocode_ingest(spark, landing, points, quarantine, ckpt))
    got = sorted((r.id, r.valid) for r in read_ingested(spark, points, quarantine).collect())
    assert got == [(1, True), (2, False), (3, False), (3, True), (4, True)]


def test_hot_spots_match_brute_force(spark, data_dir, scratch):
    from gridstats.plans.cells import points_in_cells
    from gridstats.plans.graph import cell_neighbours
    from gridstats.streaming.hot_spots import streaming_hot_spots

    folder = os.path.join(data_dir, "sf0.001")
    got = streaming_hot_spots(spark, folder).toPandas()
    assert len(got) > 0
    placed = points_in_cells(spark, folder).toPandas()
    entered = spark.read.parquet(f"{folder}/cards.parquet").select("id", "createddatetime").toPandas()
    placed = placed.merge(entered, on="id")
    pairs = cell_neighbours(spark, folder).toPandas()
    n = 100
    w = np.zeros((n, n))
    w[pairs.src.to_numpy(), pairs.dst.to_numpy()] = 1.0
    days = entered[entered.id.isin(placed.id)].createddatetime.dt.normalize()
    assert got.window_start.min() >= days.min() - pd.Timedelta(days=6) and got.window_start.max() == days.max()
    for start, grp in got.groupby("window_start"):
        end = start + pd.Timedelta(days=7)
        assert sorted(grp.cell_id) == list(range(n))
        inside = placed[(placed.createddatetime >= start) & (placed.createddatetime < end)]
        x = np.bincount(inside.cell_id.to_numpy(), minlength=n).astype(float)
        ws, s = w.sum(axis=1) + 1, w @ x + x
        sigma = np.sqrt(((x - x.mean()) ** 2).mean())
        den = sigma * np.sqrt((n * ws - ws * ws) / (n - 1))
        z = (s - x.mean() * ws) / den
        for row in grp.itertuples():
            assert row.count == x[row.cell_id]
            assert row.gi_star_z == pytest.approx(z[row.cell_id], rel=1e-9, abs=1e-9)


def _as_folder(folder, target, parts, mixed):
    """The folder's tables with cards and geocodes as folders of part files."""
    os.makedirs(target)
    for name in os.listdir(folder):
        if name not in ("cards.parquet", "geocodes.parquet"):
            os.symlink(os.path.join(folder, name), os.path.join(target, name))
            continue
        os.makedirs(os.path.join(target, name))
        table = pq.read_table(os.path.join(folder, name))
        for i in range(parts):
            rows = np.arange(i, table.num_rows, parts) if mixed else np.array_split(np.arange(table.num_rows), parts)[i]
            pq.write_table(table.take(rows), os.path.join(target, name, f"part-{i:03d}.parquet"))
    return target


@pytest.mark.parametrize("mixed", [False, True])
def test_tables_stored_as_folders_give_the_same_results(spark, data_dir, scratch, mixed):
    from gridstats.streaming import cell_counts, daily_counts, geocode_ingest, hot_spots

    one = os.path.join(data_dir, "sf0.001")
    many = _as_folder(one, os.path.join(scratch, "tables"), 3, mixed)
    jobs = [
        cell_counts.streaming_cell_counts,
        daily_counts.streaming_daily_counts,
        geocode_ingest.streaming_geocode_ingest,
        hot_spots.streaming_hot_spots,
    ]
    for job in jobs:
        got, want = (job(spark, f).toPandas() for f in (many, one))
        columns = list(want.columns)
        key = [c for c in columns if c not in ("gi_star_z", "spot")]
        got, want = (x.sort_values(key).reset_index(drop=True) for x in (got, want))
        pd.testing.assert_frame_equal(got, want, check_exact=False, rtol=1e-9)


def test_many_files_come_in_few_batches(spark, data_dir, scratch):
    tables = _as_folder(os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "tables"), 3 * TABLE_BATCHES, False)
    cards = spark.read.parquet(f"{tables}/cards.parquet")
    sizes = []
    stream = table_stream(spark, tables, "cards", cards.schema).writeStream.option("checkpointLocation", os.path.join(scratch, "ckpt"))
    run_available(stream.foreachBatch(lambda batch, _: sizes.append(batch.count())).trigger(availableNow=True).start())
    assert sum(sizes) == cards.count()
    assert 1 < len(sizes) <= TABLE_BATCHES


def test_located_cards_are_not_broadcast_for_every_batch(spark, data_dir, capsys):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    located = card_cells(t.links("accidents"), t.points, t.layer("city"))
    for counts in (count_stream(t.cards, located), entry_day_counts(t.cards, located)):
        counts.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
