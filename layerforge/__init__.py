"""Spark-native jobs for cleaning, joining and generalising vector map layers.

A layer is a DataFrame with attribute columns and a ``geom`` column holding the
geometry struct described in :mod:`layerforge.functions.geometry`. Every job is a
function from DataFrames to a DataFrame (or a written table); nothing is
collected to the driver.
"""

from layerforge.functions.geometry import GEOM_DDL, GEOM_TYPE

__all__ = ["GEOM_DDL", "GEOM_TYPE"]
