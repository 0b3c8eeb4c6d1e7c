"""Whiten embeddings: centre them and scale their principal directions to unit variance.

Vectors are turned into whole numbers first, so that means and distances from them are
exact.  The centred rows become a distributed block matrix; its transpose times itself is
the scatter, whose size is that of one vector squared, and its eigenvectors, scaled, are
the matrix that the blocks of all rows are multiplied by.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import written

STEPS = 256
BLOCK_ROWS = 1024
BLOCKS_A_TASK = 16
# Directions with a smaller share of the variance hold rounding errors only.
LEAST_SHARE = 1e-12


def whole(vector: Column) -> Column:
    """Components in steps of 1/256, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def usable(vector: Column) -> Column:
    """Neither null nor empty, and all components are finite numbers."""
    wrong = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, wrong)


def numbered(rows: DataFrame, job: str) -> tuple[DataFrame, int]:
    """Write ``rows`` with a gapless ``index`` and count them; no row leaves its task for it."""
    tagged = written(rows.withColumns({"part": F.spark_partition_id(), "nth": F.monotonically_increasing_id()}), job)
    parts = tagged.groupBy("part").agg(F.min("nth").alias("least"), F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    starts, total = [], 0
    for part in parts:
        starts.append((part["part"], total - part["least"]))
        total += part["n"]
    # One row per task of the write.
    shift = rows.sparkSession.createDataFrame(starts, "part int, shift long")
    return tagged.join(shift, "part").withColumn("index", F.col("nth") + F.col("shift")).drop("part", "nth", "shift"), total


def block_matrix(rows: DataFrame, mean: np.ndarray, n: int) -> BlockMatrix:
    """The rows' ``x`` less ``mean``, in blocks of whole rows."""
    centred = F.transform("x", lambda c, i: c - F.element_at(F.lit(mean.tolist()), (i + 1).cast("int")))
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, len(mean)).toBlockMatrix(BLOCK_ROWS, len(mean))


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix.  Tasks multiply ``BLOCKS_A_TASK`` blocks each and add up the results."""
    groups = max(1, -(-blocks.numRows() // (BLOCK_ROWS * BLOCKS_A_TASK)))
    # Spark's own method takes the number of groups, its Python wrapper doesn't pass it on.
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def projected(blocks: BlockMatrix, directions: np.ndarray) -> DataFrame:
    """``index`` and ``whitened``: each row times the ``directions``, one per column."""
    spark_matrix = Matrices.dense(*directions.shape, directions.ravel("F"))
    spark = blocks.blocks.ctx
    other = BlockMatrix(spark.parallelize([((0, 0), spark_matrix)], 1), *directions.shape)
    rows = blocks.multiply(other).toIndexedRowMatrix().rows
    return rows.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("index long, whitened array<double>")


def whiten(vectors: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Whitened coordinates of every usable vector, one row per vector.

    The fit counts each distinct vector once: ``n`` vectors with mean ``S / n``.  Columns:
    the id, ``n``, ``deviation`` (sum of ``(n x - S)^2`` over the dimensions, exact),
    ``whitened`` and ``explained`` (a value per component, by falling variance; the latter
    is its share of all variance) and ``identity_error``, by how much the covariance of the
    whitened fit differs from the identity at most.

    Vectors that are null, empty or not finite are left out, and so are those of another
    length than most.  Repeated rows come out repeated.  If the vectors vary in fewer
    directions than ``components``, there are fewer; with none, no rows are returned.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector_column))).select(F.col(id_column), whole(F.col(vector_column)).alias("x"))
    usual = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    empty = f"{id_column} long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if usual is None:
        return spark.createDataFrame([], empty)
    every, total = numbered(rows.where(F.size("x") == usual["d"]), "vectors")
    fit, n = numbered(every.select("x").distinct(), "distinct-vectors")
    sums = np.array(fit.agg(*[F.sum(F.get("x", F.lit(i))) for i in range(usual["d"])]).first(), np.int64)
    mean = sums / n
    fit_blocks = block_matrix(fit, mean, n)
    values, directions = np.linalg.eigh(scatter(fit_blocks) / n)
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > LEAST_SHARE * values.sum()]
    if not order:
        return spark.createDataFrame([], empty)
    scaled = directions[:, order] / np.sqrt(values[order])
    white = projected(fit_blocks, scaled)
    pairs = [(i, j) for i in range(len(order)) for j in range(i + 1)]
    covariance = white.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs))
    squares = F.transform("x", lambda c, i: (c * n - F.element_at(F.lit(sums.tolist()), (i + 1).cast("int"))))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda t, c: t + c * c)
    return every.join(projected(block_matrix(every, mean, total), scaled), "index").select(
        id_column, F.lit(n).cast("long").alias("n"), deviation.alias("deviation"), "whitened",
        F.lit((values[order] / values.sum()).tolist()).alias("explained"), F.lit(float(error)).alias("identity_error"))
