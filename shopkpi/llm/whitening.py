"""Whitening of vectors: uncorrelated components of equal spread, strongest first.

The centred vectors are the rows of a matrix spread over the cluster in blocks. Multiplying it
by its own transpose gives the covariance, one small matrix whose eigenvectors are found on the
driver; multiplying it by these gives the components of every vector.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopkpi.llm.components import settled, stored

BLOCK_ROWS = 1024
#: Blocks that one task multiplies and adds up.
TASK_BLOCKS = 16
#: Components weaker than this share of the whole are rounding errors of none.
NO_SPREAD = 1e-12
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def numbered(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The whole vectors of the commonest length, stored with a gapless row ``index`` from 0, and that length."""
    entry = F.col("vector")
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(
        (F.size(entry) > 0) & F.forall(entry, lambda x: x.isNotNull()))
    width = whole.agg(F.mode(F.size(entry), deterministic=True)).first()[0] or 0
    rows = stored(whole.where(F.size(entry) == width).withColumn("place", F.monotonically_increasing_id()))
    # The upper bits of a place are the part it lies in; one row for each part.
    part = F.shiftright("place", 33)
    parts = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("first"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    return rows.join(parts.select("part", (before - F.col("first")).alias("shift")), part == F.col("part")).select(
        "vec_id", "vector", (F.col("place") + F.col("shift")).alias("index")), width


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself. Python's ``multiply`` would do all of it in one task."""
    splits = 1 + matrix.numRowBlocks // TASK_BLOCKS
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitened(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row for each vector of ``vectors(vec_id, vector)`` and component, with its value.

    Vectors hold whole numbers, as quantised or fixed-point embeddings do, so that sums are exact.
    ``n`` is the number of vectors. ``deviation`` is the vector's squared distance from their
    mean times ``n`` squared, exact, or null if too large for a long. ``whitened`` is the value
    on the component, which has mean 0 and variance 1 over all vectors; ``explained`` is the
    component's share of the total variance. ``identity_error`` is the largest deviation of the
    components' covariance from the identity.

    Null and empty vectors, those with null entries and those of another length than most are
    left out. Components without variance have no rows, nor has anything if all vectors are equal.
    Repeated rows count each time; other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows, width = numbered(vectors)
    n, *sums = rows.agg(F.count(F.lit(1)), *[F.sum(F.get("vector", F.lit(i))) for i in range(width)]).first()
    if not n:
        return spark.createDataFrame([], RESULT)
    centred = rows.select("index", array_to_vector(F.zip_with(
        "vector", F.lit([s / n for s in sums]), lambda x, mean: x - mean)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, width).toBlockMatrix(
        BLOCK_ROWS, width)
    values, directions = np.linalg.eigh(scatter(matrix) / n)
    total = values.sum()
    strongest = [i for i in np.argsort(-values)[:components] if values[i] > NO_SPREAD * total]
    if not strongest:
        return spark.createDataFrame([], RESULT)
    whitening = directions[:, strongest] / np.sqrt(values[strongest])
    block = (0, 0), Matrices.dense(*whitening.shape, whitening.ravel(order="F"))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([block], 1), *whitening.shape))
    found = settled(callMLlibFunc(
        "getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model).select(
            "index", vector_to_array("vector").alias("values")))

    k = len(strongest)
    of = lambda i: F.get("values", F.lit(i))
    covariances = found.agg(*[F.covar_pop(of(i), of(j)) for i in range(k) for j in range(i, k)]).first()
    error = max(map(abs, np.array(covariances) - np.eye(k)[np.triu_indices(k)]))
    square = F.zip_with("vector", F.lit(sums), lambda x, s: F.try_multiply(n * x - s, n * x - s))
    deviation = F.aggregate(square, F.lit(0).cast("long"), F.try_add)
    return rows.select("index", "vec_id", deviation.alias("deviation")).join(found, "index").select(
        "vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit([float(values[i] / total) for i in strongest]), "at").alias("explained"),
        F.lit(float(error)).alias("identity_error"))
