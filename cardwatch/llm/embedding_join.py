"""Exact near-duplicate join of embeddings by partitioning around pivots.

Unit vectors with a cosine of at least ``least`` lie within a fixed distance of
each other.  Some vectors of each label serve as pivots, and every vector lives
in the cell of its nearest pivot.  It also visits each cell whose border is no
further away than that distance: by the triangle inequality, a close vector
beyond a border can't be further than the border itself.  So each vector meets
all its neighbours in its own cell, and cells are joined independently.  Cells
that are still large are cut into slices whose pairs are joined apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.components import Scratch, connected_components, smallest_connected
from cardwatch.tables import read_table

LEAST_COSINE = 0.98
CELL_ROWS = 2048
MAX_PIVOTS = 8192
SLICE_ROWS = 4096


def comparable(vectors: DataFrame) -> DataFrame:
    """(vec_id, place, embedding) of vectors that can link; ``place`` names label and length."""
    e = F.col("embedding")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(e.isNotNull() & F.col("label").isNotNull())
            .where(F.size(e) > 0).where(finite & F.exists(e, lambda x: x != 0))
            .select("vec_id", F.concat_ws(":", F.col("label").cast("string"), F.size(e)).alias("place"),
                    e.cast("array<double>").alias("embedding")))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors of a column whose lists have equal lengths."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = np.concatenate([p.flatten().to_numpy(zero_copy_only=False) for p in parts]).reshape(len(column), -1)
    # Scaling by the greatest component first keeps squares within range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(rows: DataFrame, cell_rows: int, max_pivots: int) -> dict[str, np.ndarray]:
    """Pivots per place, one for every ``cell_rows`` vectors and ``max_pivots`` at most over all places."""
    sizes = rows.groupBy("place").count()
    total = max(1, rows.count())
    wanted = F.greatest(F.lit(1.0), F.least(F.lit(1.0 / cell_rows), F.lit(max_pivots / total)) * F.col("count"))
    ranked = (rows.join(sizes, "place")
              # Hash-random: about twice as many as wanted pass, and the lowest stay.
              .withColumn("luck", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) / float(1 << 40))
              .where(F.col("luck") * F.col("count") <= 2 * wanted + 8)
              .groupBy("place").agg(F.array_sort(F.collect_list(F.struct("luck", "embedding"))).alias("found"),
                                    F.first(wanted).cast("int").alias("wanted"))
              .select("place", F.slice("found", F.lit(1), F.col("wanted"))["embedding"].alias("found")).collect())
    pivots = {}
    for place, found in ranked:
        points = np.array(found)
        points = points / np.abs(points).max(axis=1, keepdims=True)
        pivots[place] = np.unique(points / np.linalg.norm(points, axis=1, keepdims=True), axis=0)
    return pivots


def reachable_cells(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and which cells lie within ``reach`` of it (home included)."""
    near = vectors @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-18))
    # Distance to the plane between two pivots; squared distances differ by twice the cosines.
    border = (near[np.arange(len(vectors)), home][:, None] - near) / apart[home]
    border[np.arange(len(vectors)), home] = 0
    return home, border <= reach + 1e-9


def _join_slices(home: pa.Table, guests: pa.Table, least: float) -> pa.Table:
    """Links of each home vector among the guests, and the smallest vector it is connected with here."""
    if not len(home) or not len(guests):
        return pa.table({name: pa.array([], pa.int64()) for name in ("vec_id", "links", "root")})
    a, b = _matrix(home.column("embedding")), _matrix(guests.column("embedding"))
    a_ids, b_ids = home.column("vec_id").to_numpy(), guests.column("vec_id").to_numpy()
    copies = guests.column("copies").to_numpy()
    ids, position = np.unique(np.concatenate((a_ids, b_ids)), return_inverse=True)
    links = np.zeros(len(a), dtype=np.int64)

    def groups() -> Iterator[np.ndarray]:
        for at in range(0, len(a), 256):
            close = a[at:at + 256] @ b.T >= least
            close &= a_ids[at:at + 256, None] != b_ids
            links[at:at + 256] = close @ copies
            for row in np.flatnonzero(links[at:at + 256]):
                yield np.append(position[len(a):][close[row]], position[at + row])

    roots = smallest_connected(ids, groups())
    counted = np.zeros(len(ids), dtype=np.int64)
    counted[position[:len(a)]] = links
    return pa.table({"vec_id": ids, "links": counted, "root": roots})


def near_duplicates(vectors: DataFrame, scratch: Scratch, least: float = LEAST_COSINE, cell_rows: int = CELL_ROWS,
                    max_pivots: int = MAX_PIVOTS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding, label) whose cosine is ``least`` or more.

    Only equal, non-null labels are compared.  Vectors that are null, empty,
    zero, or hold null or non-finite components link with nothing.  Returns
    vec_id, n_links, component_id and kept, one row per vec_id.  Equal vectors
    count as links but are compared only once.
    """
    able = scratch.save(comparable(vectors))
    rows = scratch.save(able.groupBy("place", "embedding").agg(F.min("vec_id").alias("vec_id"),
                                                               F.count("*").alias("copies")))
    spark = vectors.sparkSession
    pivots = spark.sparkContext.broadcast(choose_pivots(rows, cell_rows, max_pivots))
    reach = math.sqrt(2 - 2 * least)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.array(batch.column("place").to_pylist(), dtype=object)
            for place in np.unique(places):
                own = batch.filter(pa.array(places == place))
                home, visits = reachable_cells(_matrix(own.column("embedding")), pivots.value[place], reach)
                row, cell = np.nonzero(visits)
                picked = own.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(cell), pa.array(home[row] == cell)],
                                                 [*picked.schema.names, "cell", "home"])

    visits = scratch.save(rows.mapInArrow(visit, "place string, embedding array<double>, vec_id long, copies long, "
                                                 "cell long, home boolean"))
    slices = F.ceil(F.col("n") / slice_rows).cast("int")
    sized = visits.join(F.broadcast(visits.groupBy("place", "cell").agg(F.count("*").alias("n"))), ["place", "cell"])
    every = F.sequence(F.lit(0), slices - 1)
    own = F.pmod(F.xxhash64("vec_id"), slices).cast("int")
    as_home = sized.where("home").select("*", own.alias("i"), F.explode(every).alias("j"), F.lit(True).alias("left"))
    as_guest = sized.select("*", F.explode(every).alias("i"), own.alias("j"), F.lit(False).alias("left"))

    def join(table: pa.Table) -> pa.Table:
        left = table.column("left")
        return _join_slices(table.filter(left), table.filter(pc.invert(left)), least)

    found = scratch.save(as_home.unionByName(as_guest)
                         .select("place", "cell", "i", "j", "left", "vec_id", "copies", "embedding")
                         .groupBy("place", "cell", "i", "j")
                         .applyInArrow(join, "vec_id long, links long, root long"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), scratch)
    linked = (found.groupBy("vec_id").agg(F.sum("links").alias("links"))
              .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left"))
    members = (able.join(rows.withColumnsRenamed({"vec_id": "first"}), ["place", "embedding"])
               .select("vec_id", "first", "copies").join(linked.withColumnRenamed("vec_id", "first"), "first", "left")
               .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "first").alias("component")))
    return (vectors.select("vec_id").join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of each label, with the groups that they form."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"])
    return near_duplicates(vectors, Scratch(spark, "embeddings"))
