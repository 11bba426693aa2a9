"""Whiten embeddings: project them so that their components are uncorrelated and vary by one.

The centred vectors become the rows of a distributed block matrix.  Its transpose times
itself is the scatter of all vectors, a matrix as wide as one vector, whose
eigenvectors are found where the job is started.  The same block matrix times the
whitening matrix projects every row.  Repeated vectors count once in the mean and the
scatter, so that copies do not pull the components towards themselves, but every row
is projected.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix, RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.llm.vectors import grid_vectors
from vaultflow.session import scratch_root

# A block holds about this many numbers (4 MB).
BLOCK_NUMBERS = 1 << 19

_ADDED = {"n": "long", "deviation": "decimal(38,0)", "whitened": "array<double>", "explained": "array<double>", "identity_error": "double"}


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows``, written once, with a ``number`` from 0 without gaps."""
    placed = rows.withColumn("at", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("at", 33).alias("part")
    # one row per partition
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = F.broadcast(sizes.select("part", before.alias("before")))
    return (
        placed.withColumn("part", part)
        .join(offsets, "part")
        .withColumn("number", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1))
        .drop("at", "part", "before")
    )


def _vector_column(rows: DataFrame, column: str) -> DataFrame:
    return MLUtils.convertVectorColumnsFromML(rows.withColumn(column, array_to_vector(column)), column)


def _block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """The block matrix of ``number`` and ``centred``, as wide as one block."""
    indexed = IndexedRowMatrix(_vector_column(rows.select("number", "centred"), "centred"))
    return indexed.toBlockMatrix(max(BLOCK_NUMBERS // width, 1), width)


def _scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The transpose times the matrix, summed in ``splits`` tasks.

    PySpark's ``multiply`` has no argument for the splits and would send all blocks to one task.
    """
    turned = matrix.transpose()
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(rows: DataFrame, components: int, vector_col: str = "vector") -> DataFrame:
    """``rows`` with its vectors, of whole numbers and one length, projected on the widest components.

    Added, replacing columns of the same names: ``n`` (distinct vectors), ``deviation``
    (squared distance from their mean, times ``n`` squared, exact), ``whitened`` (up to
    ``components`` values, the component with the greatest variance first),
    ``explained`` (each component's share of the whole variance) and ``identity_error``
    (the furthest that the covariance of the whitened distinct vectors is from the
    identity).  Directions in which the vectors don't differ are no components: equal
    vectors, or a single one, have none.
    """
    spark = rows.sparkSession
    scratch_root(spark)
    held = F.struct(*[rows[c] for c in rows.columns if c not in _ADDED])
    numbered = _numbered(rows.select(held.alias("held"), F.col(vector_col).alias("vector")))
    first = numbered.groupBy("vector").agg(F.min("number").alias("number")).select("number").checkpoint(eager=True)
    distinct = numbered.join(first, "number", "left_semi")
    n = first.count()
    if not n:
        return rows.where("false").withColumns({name: F.lit(None).cast(kind) for name, kind in _ADDED.items()})

    sums = distinct.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    sums = [row["sum"] for row in sums]
    width = len(sums)
    mean = F.lit([s / n for s in sums])
    centred = F.zip_with("vector", mean, lambda x, m: x - m)
    splits = max(spark.sparkContext.defaultParallelism, numbered.rdd.getNumPartitions())
    covariance = _scatter(_block_matrix(distinct.withColumn("centred", centred), width), splits) / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    kept = [i for i in range(width)[::-1] if variances[i] > variances[-1] * width * np.finfo(float).eps][:components]
    explained = [float(variances[i] / np.trace(covariance)) for i in kept]

    if kept:
        matrix = directions[:, kept] / np.sqrt(variances[kept])
        block = DenseMatrix(width, len(kept), matrix.ravel(order="F"))
        weights = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), width, len(kept))
        projected = _block_matrix(numbered.withColumn("centred", centred), width).multiply(weights).toIndexedRowMatrix().rows
        whitened = projected.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("number long, whitened array<double>").checkpoint(eager=True)
        sample = RowMatrix(_vector_column(whitened.join(first, "number", "left_semi").select("whitened"), "whitened")).computeCovariance()
        error = float(np.abs(sample.toArray() * (n - 1) / n - np.eye(len(kept))).max())
    else:
        whitened, error = numbered.select("number", F.array().cast("array<double>").alias("whitened")), 0.0

    # sum((n * x - sum) ** 2), multiplied out so that only the last steps need wide numbers
    wide = lambda c: c.cast("decimal(38,0)")
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    products = F.aggregate(F.zip_with("vector", F.lit(sums), lambda x, s: x * s), F.lit(0).cast("long"), lambda total, x: total + x)
    deviation = wide(squares) * n * n - wide(products) * 2 * n + F.lit(Decimal(sum(s * s for s in sums)))
    return numbered.join(whitened, "number").select(
        "held.*",
        F.lit(n).cast("long").alias("n"),
        wide(deviation).alias("deviation"),
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """All embeddings on the widest whitened components, one row per embedding and component.

    ``deviation`` is null where it does not fit a long, from about ten million distinct vectors on.
    """
    rows = grid_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "embedding", "vec_id")
    return whiten(rows, components).select(
        "vec_id",
        F.posexplode("whitened").alias("at", "whitened"),
        *("n", "deviation", "explained", "identity_error"),
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened",
        F.get("explained", F.col("at")).alias("explained"),
        "identity_error",
    )
