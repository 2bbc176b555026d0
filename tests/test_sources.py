import os

from gridstats.plans.common import Tables
from gridstats.sources.geocodes import geocode_ingest, read_geocodes_csv
from gridstats.sources.jdbc import jdbc_options
from gridstats.sources.tables import register_views


def test_register_views(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    names = register_views(spark, folder)
    assert "cells_city" in names
    assert spark.sql("SELECT count(*) FROM cells_city").first()[0] == 100
    linked = spark.sql("SELECT count(*) FROM cards c JOIN card_accidents a ON c.id = a.cardid").first()[0]
    assert linked > 0


def test_jdbc_reader_options():
    options = jdbc_options("jdbc:x", "cards", {"user": "a", "fetchsize": "5"})
    assert options == {"url": "jdbc:x", "dbtable": "cards", "user": "a", "fetchsize": "5", "preferTimestampNTZ": "true"}


def test_quoted_addresses_keep_their_columns(spark, scratch):
    # The address is made up for the test.
    with open(os.path.join(scratch, "geo.csv"), "w", encoding="utf-8") as f:
        f.write("id,address,translated_address,longitude,latitude\n")
        f.write('1,"Казань, ""Ромашка"", д. 1",Kazan,49.1,55.8\n')
    row = geocode_ingest(read_geocodes_csv(spark, scratch)).first()
    assert (row.address, row.x, row.y) == ('Казань, "Ромашка", д. 1', 49.1, 55.8)


def test_a_changed_grid_is_read_again(spark, data_dir, scratch):
    cells = spark.read.parquet(os.path.join(data_dir, "sf0.001", "cells_city.parquet"))
    cells.write.parquet(os.path.join(scratch, "cells_city.parquet"))
    assert Tables(spark, scratch).facts("city").n == 100
    cells.where("minx < '55.73'").coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, "cells_city.parquet"))
    assert Tables(spark, scratch).facts("city").n == 20
