"""Vector tile files: features cut into Web Mercator tiles, encoded one by one and gathered into a file a tile.

A feature is dealt to the tiles of the lowest zoom by its box, and each of these
rows follows the feature's exact shape down to the highest zoom, so a large
feature spreads over many tasks. What is shuffled are the encoded pieces.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerforge.functions import geometry as G
from layerforge.functions import topology as T


def cut_into_tiles(df: DataFrame, key: str, geom: str, first: int, last: int, drop_small: bool = False) -> DataFrame:
    """The tiles of zooms ``first`` to ``last`` that each feature meets, edges included: key, z, x, y, features.

    ``geom`` is in SRID 3857 and valid. With ``drop_small``, a feature is left out
    at zooms where the square root of its area is below a pixel. ``features`` is its encoded shape in the tile, empty where it
    is too small to draw.
    """
    half, side = G.MERCATOR_HALF_WORLD, 2 * G.MERCATOR_HALF_WORLD / 2**first
    # a box that ends on a tile's edge meets both tiles there
    span = lambda low, high: F.expr(f"sequence(greatest(0, cast(ceil(({low}) / {side!r}D) AS int) - 1), least({2**first - 1}, cast(floor(({high}) / {side!r}D) AS int)))")
    b = f"`{geom}`.bbox"
    dealt = df.select(F.col(key).alias("key"), geom, F.explode(span(f"{b}.xmin + {half!r}D", f"{b}.xmax + {half!r}D")).alias("x"))
    dealt = dealt.withColumn("y", F.explode(span(f"{half!r}D - {b}.ymax", f"{half!r}D - {b}.ymin")))
    pieces = T.call("lf_tile_features", F.col(geom), F.lit(drop_small), F.col("key").cast("long"), F.lit(first), F.col("x"), F.col("y"), F.lit(last))
    return dealt.select("key", F.explode(pieces).alias("piece")).select("key", "piece.*")


def write_tiles(pieces: DataFrame, folder: str, counts: Mapping[str, str]) -> DataFrame:
    """One file ``folder/z/x/y.mvt`` for each tile, written when the result is: z, x, y, counts, path, size.

    ``pieces`` has ``layer`` and the columns of :func:`cut_into_tiles`; ``counts``
    names a column for each layer whose features are counted. A tile's pieces
    come together in one row, as they do in its file.
    """
    tiles = pieces.groupBy("z", "x", "y").agg(
        *[F.count_if(F.col("layer") == layer).alias(name) for name, layer in counts.items()],
        F.array_sort(F.collect_list(F.struct("layer", "key", "features"))).alias("pieces"),
    )
    tiles = tiles.withColumn("path", F.concat_ws("/", F.lit(folder), "z", "x", F.concat(F.col("y").cast("string"), F.lit(".mvt"))))
    return tiles.select("z", "x", "y", *counts, "path", T.call("lf_write_tile", F.col("path"), F.col("pieces")).alias("size"))
