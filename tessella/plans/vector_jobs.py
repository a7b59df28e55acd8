"""Jobs over the current-vector tensor X (row layout, 64 doubles per row).

Row-wise operators are single projections over X (no shuffle). Pair operators
join ``vector_pairs`` to X twice on vec_id; reductions across rows use
partially aggregated ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions import arrays as A
from tessella.operators.batches import double_lists
from tessella.operators.linalg import gram
from tessella.operators.nn import apply_model_rows
from tessella.session import work_dir
from tessella.sources import vectors as V
from tessella.sources.models import Layer, Model
from tessella.sources.tables import read_table


def _x(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.load_tensor(read_table(spark, data_dir, "vectors"))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of X without positions, for jobs that need none."""
    return V.tensor_rows(read_table(spark, data_dir, "vectors"))


# ----------------------------------------------------------------- sources


def upsert_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-vector table: newest valid version of every vec_id."""
    return V.valid_current_vectors(read_table(spark, data_dir, "vectors"))


def vector_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest vector versions that fail validation, with the reason."""
    return V.vector_quarantine(read_table(spark, data_dir, "vectors"))


def shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of every stored vector row: counts, lengths and bad elements."""
    return V.shape_profile(read_table(spark, data_dir, "vectors"))


def load_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """X: current vectors with 64 non-null elements, as doubles, numbered 0..n-1 by vec_id."""
    return _x(spark, data_dir)


# -------------------------------------------------------------- row-wise maps


def map_rows(x: DataFrame, fn: Callable[[Column], Column], name: str = "v") -> DataFrame:
    """Apply an element-wise column function to every element of every row of X."""
    return x.select("id", A.amap(F.col("v"), fn).alias(name))


def exp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential of every element of X; overflow gives +infinity."""
    return map_rows(_x(spark, data_dir), F.exp)


def sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic function of every element of X."""
    return map_rows(_x(spark, data_dir), A.sigmoid)


def clamp(spark: SparkSession, data_dir: str, lo: float = 0.0) -> DataFrame:
    """Every element of X raised to at least ``lo``; NaN stays NaN."""
    return map_rows(_x(spark, data_dir), lambda t: A.clamp_min(t, lo))


def add_one_model(c: float = 1.0) -> Callable[[Column], Column]:
    """The add-one model as an element-wise column function."""
    return lambda t: t + F.lit(float(c))


def apply_model(x: DataFrame, model: Callable[[Column], Column]) -> DataFrame:
    """Apply a user-defined element-wise model (a Column function) to every element."""
    return map_rows(x, model)


def apply_model_add_one(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """The add-one model (x + c) applied to every element of X."""
    return apply_model(_x(spark, data_dir), add_one_model(c))


def where_select(spark: SparkSession, data_dir: str, c: float = 0.1) -> DataFrame:
    """Keep an element of X above ``c``, else double it."""
    return map_rows(_x(spark, data_dir), lambda t: F.when(A.gt(t, c), t).otherwise(t * 2.0))


def mask_and(spark: SparkSession, data_dir: str, lo: float = -0.1, hi: float = 0.1) -> DataFrame:
    """Element mask of X: above ``lo`` and below ``hi`` (false for NaN)."""
    return map_rows(_x(spark, data_dir), lambda t: A.gt(t, lo) & A.lt(t, hi), "m")


def any_true(spark: SparkSession, data_dir: str, c: float = 0.3) -> DataFrame:
    """Per row of X: whether some element is above ``c``."""
    return _x(spark, data_dir).select("id", F.exists("v", lambda t: A.gt(t, c)).alias("any"))


def all_true(spark: SparkSession, data_dir: str, c: float = -0.3) -> DataFrame:
    """Per row of X: whether every element is above ``c``."""
    return _x(spark, data_dir).select("id", F.forall("v", lambda t: A.gt(t, c)).alias("all"))


def argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of X: position of the largest element (first on ties, first NaN wins) and its flat position."""
    x = _x(spark, data_dir)
    am = A.argmax_first(F.col("v"))
    return x.select("id", am.alias("argmax"), (F.col("id") * V.WIDTH + am).cast("bigint").alias("flat"))


def argmin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of X: position of the smallest element (first on ties, first NaN wins)."""
    return _x(spark, data_dir).select("id", A.argmin_first(F.col("v")).alias("argmin"))


def pick_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """``x[label]`` of every row; a null label gives null."""
    x = _x(spark, data_dir)
    return x.select("id", "label", F.when(F.col("label").isNotNull(), F.col("v")[F.col("label")]).alias("v"))


def cast(spark: SparkSession, data_dir: str, scale: float = 8.0) -> DataFrame:
    """Every element of ``scale·x`` as boolean, short, long, half, float and double.

    Rows holding NaN, infinity or values beyond an integer type are left out
    (``cast_errors`` lists them)."""
    x = _x(spark, data_dir).select("id", F.transform("v", lambda t: t * F.lit(float(scale))).alias("x"))
    ok = x.where(~_cast_error(F.col("x")))
    return ok.select(
        "id",
        F.transform("x", lambda t: t != 0).alias("as_bool"),
        F.transform("x", lambda t: t.cast("smallint")).alias("as_short"),
        F.transform("x", lambda t: t.cast("bigint")).alias("as_long"),
        F.transform("x", lambda t: A.round_half(t).cast("float")).alias("as_half"),
        F.transform("x", lambda t: t.cast("float")).alias("as_float"),
        F.col("x").alias("as_double"),
    )


def _cast_error(x: Column) -> Column:
    return F.exists(
        x, lambda t: ~A.is_finite(t) | (t <= F.lit(-32769.0)) | (t >= F.lit(32768.0))
    )


def cast_errors(spark: SparkSession, data_dir: str, scale: float = 8.0) -> DataFrame:
    """Rows whose scaled values cannot be cast to an integer type."""
    x = _x(spark, data_dir).select("id", F.transform("v", lambda t: t * F.lit(float(scale))).alias("x"))
    return x.where(_cast_error(F.col("x"))).select("id", F.lit("not_castable_to_integer").alias("error"))


# ------------------------------------------------------- indexing and layout


def element(spark: SparkSession, data_dir: str, i: int = 2, j: int = -1) -> DataFrame:
    """``X[i][j]``; negative positions count from the end; no row when outside."""
    x = _x(spark, data_dir)
    n = x.count()
    ri = i + n if i < 0 else i
    rj = j + V.WIDTH if j < 0 else j
    if not (0 <= ri < n and 0 <= rj < V.WIDTH):
        return x.sparkSession.createDataFrame([], "i bigint, j bigint, v double")
    return x.where(F.col("id") == ri).select(
        F.lit(ri).cast("bigint").alias("i"), F.lit(rj).cast("bigint").alias("j"), F.col("v")[rj].alias("v")
    )


def slice_block(spark: SparkSession, data_dir: str, r0: int = 10, r1: int = 20, c0: int = 8, c1: int = 16) -> DataFrame:
    """Rows r0..r1-1 and columns c0..c1-1 of X (bounds clipped), renumbered from 0."""
    x = _x(spark, data_dir)
    n = x.count()
    r0, r1, c0, c1 = _clip(r0, n), _clip(r1, n), _clip(c0, V.WIDTH), _clip(c1, V.WIDTH)
    width = max(0, c1 - c0)
    cols = F.slice("v", c0 + 1, width) if width else F.array().cast("array<double>")
    return x.where((F.col("id") >= r0) & (F.col("id") < r1)).select(
        (F.col("id") - r0).alias("id"), cols.alias("v")
    )


def _clip(a: int, hi: int) -> int:
    return max(0, min(a, hi))


def rows_to_cells(x: DataFrame) -> DataFrame:
    """Row layout to cell layout: one row per (id, j) with the label carried along."""
    return x.select("id", F.posexplode("v").alias("j", "v"), "label").select(
        "id", F.col("j").cast("bigint").alias("j"), "v", "label"
    )


def convert_layout_rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """X in cell layout, one row per element."""
    return rows_to_cells(_x(spark, data_dir))


def diag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row as the diagonal of a 64×64 matrix; only the diagonal is listed."""
    cells = rows_to_cells(_x(spark, data_dir))
    return cells.select("id", F.col("j").alias("i"), "j", "v")


# ----------------------------------------------------- reductions across rows


def axis_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means per column (axis 0), per row (axis 1) and overall."""
    x = _x(spark, data_dir)
    cells = _rows(spark, data_dir).select(F.posexplode("v").alias("k", "x"))
    cols = cells.groupBy("k").agg(F.avg("x").alias("mean")).select(
        F.lit(0).alias("axis"), F.col("k").cast("bigint").alias("pos"), "mean")
    rows = x.select(F.lit(1).alias("axis"), F.col("id").alias("pos"),
                    (A.asum(F.col("v")) / F.lit(float(V.WIDTH))).alias("mean"))
    total = cells.agg(F.avg("x").alias("mean")).select(
        F.lit(-1).alias("axis"), F.lit(0).cast("bigint").alias("pos"), "mean")
    return cols.unionByName(rows).unionByName(total)


def mean_vector_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise mean vector and row count per label (null label is a group)."""
    cells = _rows(spark, data_dir).select("label", F.posexplode("v").alias("k", "x"))
    means = cells.groupBy("label", "k").agg(F.avg("x").alias("m"), F.count(F.lit(1)).alias("n"))
    vec = means.groupBy("label").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("k", "m"))).alias("_s"))
    return vec.select("label", "n", F.transform("_s", lambda s: s["m"]).alias("mean"))


def column_means(x: DataFrame) -> list[float]:
    """The 64 column means of X (a partially aggregated job; 64 values reach the driver)."""
    cells = x.select(F.posexplode("v").alias("k", "x"))
    rows = cells.groupBy("k").agg(F.avg("x").alias("m")).collect()
    means = [float("nan")] * V.WIDTH
    for r in rows:
        means[r["k"]] = r["m"]
    return means


def broadcast_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center X: subtract the 1×64 row of column means from every row (the
    size-one axis is stretched by embedding the means as a literal)."""
    x = _x(spark, data_dir)
    mu = F.lit(column_means(_rows(spark, data_dir)))
    return x.select("id", F.zip_with("v", mu, lambda a, b: a - b).alias("v"))


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``XᵀX·64/n`` over the rows of X whose elements are all finite."""
    x = _rows(spark, data_dir).where(F.forall("v", A.is_finite))
    return gram(x, V.WIDTH).select("j", "k", "v")


def ml_vectors(rows: DataFrame, column: str = "v") -> DataFrame:
    """``rows`` with an array column as Spark ML vectors, which its estimators take."""
    return rows.withColumn(column, array_to_vector(column))


def array_rows(rows: DataFrame, column: str = "v") -> DataFrame:
    """The inverse of :func:`ml_vectors`."""
    return rows.withColumn(column, vector_to_array(column))


def principal_components(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Directions of greatest variance of X, with the variance along each and its share of the total.

    Rows with an infinite or NaN element are left out. ``<run_dir>/coordinates`` gets every vector
    in these directions, centered: ``(vec_id, v)``. No rows in, no rows out.
    """
    run = run_dir or work_dir(spark, "components")
    x = _rows(spark, data_dir).where(F.forall("v", A.is_finite)).select("vec_id", "v")
    moments = x.select(F.posexplode("v").alias("k", "e")).groupBy("k").agg(
        F.count("e").alias("n"), F.avg("e").alias("mean"), F.var_pop("e").alias("variance")).orderBy("k").collect()  # one row per element
    schema = "component int, variance double, share double, direction array<double>"
    if not moments:
        x.write.parquet(f"{run}/coordinates")
        return spark.createDataFrame([], schema)
    mean, total = np.array([m["mean"] for m in moments]), sum(m.variance for m in moments)
    directions, share = np.eye(V.WIDTH), np.zeros(V.WIDTH)
    if total > 0:
        fitted = PCA(k=V.WIDTH, inputCol="v").fit(ml_vectors(x))
        directions, share = fitted.pc.toArray().T, np.array(fitted.explainedVariance)
    largest = np.abs(directions).argmax(axis=1)
    directions = directions * np.where(directions[np.arange(V.WIDTH), largest] < 0, -1.0, 1.0)[:, None]
    share = np.where(share < 1e-10 * share[0], 0.0, share)

    layer = Layer(1, "linear", V.WIDTH, V.WIDTH, weight=directions, bias=-directions @ mean)
    apply_model_rows(x, Model(0, 0, [V.WIDTH], [layer]), "v", "at", ["vec_id"]).withColumnRenamed("at", "v").write.parquet(f"{run}/coordinates")
    return spark.createDataFrame(
        [(k + 1, float(s * total), float(s / share.sum()) if total > 0 else None, d.tolist()) for k, (s, d) in enumerate(zip(share, directions))], schema)


def point_network(batch: np.ndarray, weights=(((0.2, 0.5), (-0.4, 0.6)), ((0.1, -0.3), (-0.5, 0.8)))) -> np.ndarray:
    """Two sigmoid layers without biases over each vector's consecutive pairs of elements."""
    points = batch.reshape(len(batch), -1, 2)
    with np.errstate(over="ignore", invalid="ignore"):
        for (a, b), (c, d) in weights:
            x, y = points[..., 0], points[..., 1]
            points = 1 / (1 + np.exp(-np.stack([a * x + b * y, c * x + d * y], axis=-1)))
    return points.reshape(len(batch), -1)


def apply_batch_model(spark: SparkSession, data_dir: str, model: Callable[..., np.ndarray] = point_network,
                      **parameters) -> DataFrame:
    """A caller's own NumPy model over X: ``model(batch, **parameters)`` gets the
    vectors of a batch as the rows of a matrix and returns one result row for each."""
    shipped = spark.sparkContext.broadcast(cloudpickle.dumps((model, parameters)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, given = cloudpickle.loads(shipped.value)
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"id": pdf["id"], "v": double_lists(list(own(np.stack(pdf["v"]), **given)))})

    return _x(spark, data_dir).select("id", "v").mapInPandas(run, "id long, v array<double>")


# ---------------------------------------------------------------------- pairs


def pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(pair_id, l, r)`` for every pair whose two vectors are both in X.

    Each pair is split into its two ends, the ends are joined to X in one join
    and regrouped by pair, so X (the newest-version aggregation over all
    vectors) is computed once. A pair missing a vector keeps only one end
    and is dropped.
    """
    x = V.tensor_rows(read_table(spark, data_dir, "vectors")).select("vec_id", "v")
    pairs = read_table(spark, data_dir, "vector_pairs").select("pair_id", "left_id", "right_id")
    ends = pairs.select(
        "pair_id",
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("left_id").alias("vec_id")),
            F.struct(F.lit(1).alias("side"), F.col("right_id").alias("vec_id")),
        )).alias("e"),
    ).select("pair_id", "e.side", "e.vec_id")
    joined = ends.join(x, "vec_id")
    both = joined.groupBy("pair_id").agg(
        F.first(F.when(F.col("side") == 0, F.col("v")), ignorenulls=True).alias("l"),
        F.first(F.when(F.col("side") == 1, F.col("v")), ignorenulls=True).alias("r"),
    )
    return both.where(F.col("l").isNotNull() & F.col("r").isNotNull())


def _pairwise(spark, data_dir, fn, name="v"):
    return pair_rows(spark, data_dir).select("pair_id", F.zip_with("l", "r", fn).alias(name))


def elementwise_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left plus right vector of every pair."""
    return _pairwise(spark, data_dir, lambda a, b: a + b)


def elementwise_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left minus right vector of every pair."""
    return _pairwise(spark, data_dir, lambda a, b: a - b)


def elementwise_multiply(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """``c`` times left times right vector of every pair."""
    return _pairwise(spark, data_dir, lambda a, b: F.lit(float(c)) * a * b)


def elementwise_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left over right vector of every pair; x/0 is ±infinity or NaN."""
    return _pairwise(spark, data_dir, A.ieee_divide)


def power(spark: SparkSession, data_dir: str) -> DataFrame:
    """``|left| ** right`` element-wise."""
    return _pairwise(spark, data_dir, lambda a, b: A.ieee_pow(F.abs(a), b))


def compare(spark: SparkSession, data_dir: str, c: float = 0.0) -> DataFrame:
    """Element masks of every pair: left > c, left < c, left = right (false for NaN)."""
    p = pair_rows(spark, data_dir)
    cl = F.lit(float(c))
    return p.select(
        "pair_id",
        F.transform("l", lambda t: A.gt(t, cl)).alias("gt"),
        F.transform("l", lambda t: A.lt(t, cl)).alias("lt"),
        F.zip_with("l", "r", A.eq).alias("eq"),
    )


def dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner product of the two vectors of every pair."""
    return pair_rows(spark, data_dir).select("pair_id", A.adot(F.col("l"), F.col("r")).alias("dot"))


def concat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two vectors of every pair side by side (128 values)."""
    return pair_rows(spark, data_dir).select("pair_id", F.concat("l", "r").alias("v"))


# ------------------------------------------------ reference SQL (DuckDB dialect)

# X: current vectors with 64 non-null elements, numbered by vec_id
TENSOR_CTE = """
cur AS (SELECT vec_id, image_id, v, label, updated_at FROM vectors
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY updated_at DESC) = 1),
parsed AS (SELECT vec_id, image_id, TRY_CAST(v AS FLOAT[]) AS a, v AS raw, label, updated_at FROM cur),
X AS (SELECT (row_number() OVER (ORDER BY vec_id) - 1)::BIGINT AS id, vec_id, CAST(a AS DOUBLE[]) AS v, label
      FROM parsed
      WHERE a IS NOT NULL AND len(a) = 64 AND len(list_filter(a, lambda e: e IS NULL)) = 0)
"""

# pairs whose two vectors are both rows of X
PAIRS_CTE = TENSOR_CTE + """,
P AS (SELECT p.pair_id, l.v AS l, r.v AS r
      FROM vector_pairs p JOIN X l ON l.vec_id = p.left_id JOIN X r ON r.vec_id = p.right_id)
"""

CURRENT_TENSOR_SQL = "WITH " + TENSOR_CTE + "SELECT id, vec_id, v, label FROM X"

VALID_CURRENT_VECTORS_SQL = "WITH " + TENSOR_CTE + """
SELECT vec_id, image_id, CAST(a AS DOUBLE[]) AS v, label, updated_at FROM parsed
WHERE a IS NOT NULL AND len(a) = 64
  AND len(list_filter(a, lambda e: e IS NULL OR isnan(e) OR isinf(e))) = 0
"""

VECTOR_PROFILE_SQL = """
WITH p AS (SELECT vec_id, v, TRY_CAST(v AS FLOAT[]) AS a FROM vectors)
SELECT count(*)::BIGINT AS rows, count(DISTINCT vec_id)::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE v IS NULL)::BIGINT AS null_arrays,
       min(len(a))::INT AS min_len, max(len(a))::INT AS max_len,
       coalesce(sum(len(a)), 0)::BIGINT AS elements,
       count(*) FILTER (WHERE a IS NOT NULL AND len(a) <> 64)::BIGINT AS ragged,
       count(*) FILTER (WHERE len(list_filter(a, lambda e: e IS NULL)) > 0)::BIGINT AS null_elements,
       count(*) FILTER (WHERE len(list_filter(a, lambda e: e IS NOT NULL AND (isnan(e) OR isinf(e)))) > 0)::BIGINT
         AS nonfinite,
       'float' AS element_type
FROM p
"""

TENSOR_EXP_SQL = "WITH " + TENSOR_CTE + "SELECT id, list_transform(v, lambda e: exp(e)) AS v FROM X"

TENSOR_RELU_SQL = (
    "WITH " + TENSOR_CTE
    + "SELECT id, list_transform(v, lambda e: CASE WHEN isnan(e) THEN e WHEN e < 0 THEN 0.0 ELSE e END) AS v FROM X"
)

TENSOR_SIGMOID_SQL = "WITH " + TENSOR_CTE + "SELECT id, list_transform(v, lambda e: 1.0 / (1.0 + exp(-e))) AS v FROM X"

TENSOR_PLUS_ONE_SQL = "WITH " + TENSOR_CTE + "SELECT id, list_transform(v, lambda e: e + 1.0) AS v FROM X"

TENSOR_KEEP_OR_DOUBLE_SQL = (
    "WITH " + TENSOR_CTE
    + "SELECT id, list_transform(v, lambda e: CASE WHEN NOT isnan(e) AND e > 0.1 THEN e ELSE 2.0 * e END) AS v FROM X"
)

TENSOR_BAND_MASK_SQL = (
    "WITH " + TENSOR_CTE
    + "SELECT id, list_transform(v, lambda e: NOT isnan(e) AND e > -0.1 AND e < 0.1) AS m FROM X"
)

TENSOR_ANY_ABOVE_SQL = (
    "WITH " + TENSOR_CTE
    + "SELECT id, len(list_filter(v, lambda e: NOT isnan(e) AND e > 0.3)) > 0 AS any FROM X"
)

TENSOR_ALL_ABOVE_SQL = (
    "WITH " + TENSOR_CTE
    + "SELECT id, len(list_filter(v, lambda e: isnan(e) OR NOT (e > -0.3))) = 0 AS all FROM X"
)

TENSOR_ARGMAX_SQL = "WITH " + TENSOR_CTE + """,
A AS (SELECT id, CASE WHEN len(list_filter(v, lambda e: isnan(e))) > 0
                      THEN list_position(list_transform(v, lambda e: isnan(e)), true)
                      ELSE list_position(v, list_max(v)) END - 1 AS am FROM X)
SELECT id, am::INT AS argmax, (id * 64 + am)::BIGINT AS flat FROM A
"""

TENSOR_ARGMIN_SQL = "WITH " + TENSOR_CTE + """
SELECT id, (CASE WHEN len(list_filter(v, lambda e: isnan(e))) > 0
                 THEN list_position(list_transform(v, lambda e: isnan(e)), true)
                 ELSE list_position(v, list_min(v)) END - 1)::INT AS argmin FROM X
"""

TENSOR_PICK_LABEL_SQL = "WITH " + TENSOR_CTE + "SELECT id, label, v[label + 1] AS v FROM X"

TENSOR_CELLS_SQL = "WITH " + TENSOR_CTE + """
SELECT id, (k - 1)::BIGINT AS j, v[k] AS v, label FROM X, range(1, 65) r(k)
"""

TENSOR_DIAGONAL_SQL = "WITH " + TENSOR_CTE + """
SELECT id, (k - 1)::BIGINT AS i, (k - 1)::BIGINT AS j, v[k] AS v FROM X, range(1, 65) r(k)
"""

TENSOR_ELEMENT_2_LAST_SQL = "WITH " + TENSOR_CTE + """
SELECT 2::BIGINT AS i, 63::BIGINT AS j, v[64] AS v FROM X WHERE id = 2
"""

TENSOR_BLOCK_SQL = "WITH " + TENSOR_CTE + """
SELECT id - 10 AS id, v[9:16] AS v FROM X WHERE id >= 10 AND id < 20
"""

TENSOR_AXIS_MEANS_SQL = "WITH " + TENSOR_CTE + """,
C AS (SELECT (k - 1)::BIGINT AS k, v[k] AS x FROM X, range(1, 65) r(k))
SELECT 0 AS axis, k AS pos, avg(x) AS mean FROM C GROUP BY k
UNION ALL SELECT 1, id, list_sum(v) / 64.0 FROM X
UNION ALL SELECT -1, 0::BIGINT, avg(x) FROM C
"""

TENSOR_LABEL_MEANS_SQL = "WITH " + TENSOR_CTE + """,
C AS (SELECT label, k, v[k] AS x FROM X, range(1, 65) r(k)),
M AS (SELECT label, k, avg(x) AS m FROM C GROUP BY label, k)
SELECT M.label, any_value(N.n) AS n, list(m ORDER BY k) AS mean
FROM M JOIN (SELECT label, count(*)::BIGINT AS n FROM X GROUP BY label) N
  ON M.label IS NOT DISTINCT FROM N.label
GROUP BY M.label
"""

TENSOR_CENTERED_SQL = "WITH " + TENSOR_CTE + """,
C AS (SELECT k, avg(v[k]) AS mu FROM X, range(1, 65) r(k) GROUP BY k),
MU AS (SELECT list(mu ORDER BY k) AS mu FROM C)
SELECT id, list_transform(range(1, 65), lambda k: v[k] - mu[k]) AS v FROM X, MU
"""

TENSOR_SCALED_GRAM_SQL = "WITH " + TENSOR_CTE + """,
F AS (SELECT v FROM X WHERE len(list_filter(v, lambda e: isnan(e) OR isinf(e))) = 0),
N AS (SELECT count(*) AS n FROM F)
SELECT (a - 1)::BIGINT AS j, (b - 1)::BIGINT AS k, sum(v[a] * v[b]) * 64.0 / any_value(n) AS v
FROM F, range(1, 65) r(a), range(1, 65) s(b), N
GROUP BY a, b
"""

PAIR_SUM_SQL = "WITH " + PAIRS_CTE + "SELECT pair_id, list_transform(range(1, 65), lambda k: l[k] + r[k]) AS v FROM P"

PAIR_DIFFERENCE_SQL = (
    "WITH " + PAIRS_CTE + "SELECT pair_id, list_transform(range(1, 65), lambda k: l[k] - r[k]) AS v FROM P"
)

PAIR_PRODUCT_SQL = (
    "WITH " + PAIRS_CTE + "SELECT pair_id, list_transform(range(1, 65), lambda k: 1.0 * l[k] * r[k]) AS v FROM P"
)

PAIR_QUOTIENT_SQL = "WITH " + PAIRS_CTE + """
SELECT pair_id, list_transform(range(1, 65), lambda k:
  CASE WHEN r[k] = 0 THEN (CASE WHEN isnan(l[k]) OR l[k] = 0 THEN 'nan' WHEN l[k] > 0 THEN 'inf' ELSE '-inf' END)::DOUBLE
       ELSE l[k] / r[k] END) AS v
FROM P
"""

PAIR_ABS_POWER_SQL = "WITH " + PAIRS_CTE + """
SELECT pair_id, list_transform(range(1, 65), lambda k:
  CASE WHEN r[k] = 0 OR abs(l[k]) = 1 THEN 1.0
       WHEN abs(l[k]) = 0 AND r[k] < 0 THEN 'inf'::DOUBLE
       ELSE pow(abs(l[k]), r[k]) END) AS v
FROM P
"""

PAIR_COMPARE_SQL = "WITH " + PAIRS_CTE + """
SELECT pair_id,
  list_transform(l, lambda e: NOT isnan(e) AND e > 0) AS gt,
  list_transform(l, lambda e: NOT isnan(e) AND e < 0) AS lt,
  list_transform(range(1, 65), lambda k: NOT isnan(l[k]) AND NOT isnan(r[k]) AND l[k] = r[k]) AS eq
FROM P
"""

PAIR_DOT_SQL = "WITH " + PAIRS_CTE + """
SELECT pair_id, list_reduce(list_transform(range(1, 65), lambda k: l[k] * r[k]), lambda a, b: a + b) AS dot FROM P
"""

PAIR_CONCAT_SQL = "WITH " + PAIRS_CTE + "SELECT pair_id, list_concat(l, r) AS v FROM P"
