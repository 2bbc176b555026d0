"""Spatial clustering of geolocated incidents on Spark.

The library reads incident cards, their category links and geocoder output,
places incidents in the cells of rectangular grids, links neighbouring cells
into a weights table, and computes global and local spatial autocorrelation
statistics (Moran's I, Geary's C, Getis-Ord G, Gi and Gi*).

Every operator is a function from DataFrames to DataFrames built from
built-in Spark expressions, so Catalyst plans it and the work runs on the
executors.
"""

__version__ = "0.1.0"
