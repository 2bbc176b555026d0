"""Look up a query's function of (spark, folder) by its name."""

from gridstats.plans import cells, clustering, daily, graph, ingest, locations, statistics, trends
from gridstats.streaming import cell_counts as stream_cells
from gridstats.streaming import daily_counts as stream_daily
from gridstats.streaming import geocode_ingest as stream_geocodes
from gridstats.streaming import hot_spots as stream_hot_spots

MODULES = [ingest, cells, graph, statistics, clustering, daily, locations, trends, stream_cells, stream_daily, stream_geocodes, stream_hot_spots]
ORDERED = {"preview", "sufferer_incident_listing"}


def query(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
