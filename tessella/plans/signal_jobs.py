"""Jobs over long one-dimensional series in cell layout ``(signal_id, t, value)``.

Series can be very long and one series may hold a large share of all samples,
so nothing here puts a whole series into one task: element-wise maps are
projections, extremes are partially aggregated ``min``/``max`` over ordered
structs, and positions along a sort order come from ``ordinal`` (a sampled
range sort), not from a window partitioned by series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions import arrays as A
from tessella.operators.positions import ordinal
from tessella.sources.tables import read_table


def distinct_samples(signals: DataFrame) -> DataFrame:
    """One row per (signal_id, t); rows sharing that key are copies."""
    return signals.select("signal_id", "t", "value").dropDuplicates(["signal_id", "t"])


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct samples with a non-null value."""
    return distinct_samples(read_table(spark, data_dir, "signals")).where(F.col("value").isNotNull())


# ----------------------------------------------------------- element-wise maps


def add_scalar(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Every sample plus the constant ``c``; NaN stays NaN."""
    return samples(spark, data_dir).select("signal_id", "t", (F.col("value") + F.lit(float(c))).alias("v"))


def sqrt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square root; a negative value gives NaN (Spark's ``sqrt`` does not raise)."""
    return samples(spark, data_dir).select("signal_id", "t", F.sqrt("value").alias("v"))


def abs_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute value of every sample."""
    return samples(spark, data_dir).select("signal_id", "t", F.abs("value").alias("v"))


def remainder(spark: SparkSession, data_dir: str, d: float = 2.0) -> DataFrame:
    """Remainder of every sample divided by ``d``, with the sign of ``d``."""
    if d == 0:
        raise ValueError("the divisor must be non-zero")
    return samples(spark, data_dir).select("signal_id", "t", A.floor_remainder(F.col("value"), d).alias("r"))


def sin_cos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of every sample, the two curves as one table."""
    return samples(spark, data_dir).select("signal_id", "t", F.sin("value").alias("sin"), F.cos("value").alias("cos"))


def unsqueeze(spark: SparkSession, data_dir: str, d: int = 0) -> DataFrame:
    """Each series as a 1×L (d = 0) or L×1 (d = 1) array in cell layout."""
    if d not in (0, 1):
        raise ValueError("a series can gain axis 0 or 1")
    s = samples(spark, data_dir)
    zero = F.lit(0).cast("bigint")
    r, c = (zero, F.col("t")) if d == 0 else (F.col("t"), zero)
    return s.select("signal_id", r.alias("r"), c.alias("c"), F.col("value").alias("v"))


# -------------------------------------------------------------------- extremes


def _norm(x):
    """-0.0 becomes 0.0 so that both zeros compare as one value."""
    return x + F.lit(0.0)


def max_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest value per series and its first position; a NaN wins."""
    s = samples(spark, data_dir)
    nan = F.isnan("value")
    key = F.struct(nan.alias("n"), F.when(nan, F.lit(0.0)).otherwise(_norm(F.col("value"))).alias("x"),
                   (-F.col("t")).alias("nt"))
    best = s.groupBy("signal_id").agg(F.max(key).alias("k"))
    return best.select(
        "signal_id",
        F.when(F.col("k.n"), F.lit(float("nan"))).otherwise(F.col("k.x")).alias("value"),
        (-F.col("k.nt")).alias("t"),
    )


def min_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest value per series and its first position; a NaN wins."""
    s = samples(spark, data_dir)
    nan = F.isnan("value")
    key = F.struct((~nan).alias("n"), F.when(nan, F.lit(0.0)).otherwise(_norm(F.col("value"))).alias("x"),
                   F.col("t").alias("t"))
    best = s.groupBy("signal_id").agg(F.min(key).alias("k"))
    return best.select(
        "signal_id",
        F.when(~F.col("k.n"), F.lit(float("nan"))).otherwise(F.col("k.x")).alias("value"),
        F.col("k.t").alias("t"),
    )


# --------------------------------------------------------------- order & rank


def unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per series, ranked ascending; all NaNs are one value, last."""
    vals = samples(spark, data_dir).select("signal_id", _norm(F.col("value")).alias("value")).distinct()
    ranked = ordinal(vals, [F.col("value").asc()], group=["signal_id"], name="rank")
    return ranked.select("signal_id", "rank", "value")


def sort_with_index(spark: SparkSession, data_dir: str, descending: bool = False) -> DataFrame:
    """Each series sorted by value (ties by t), NaN last in both directions,
    with each sample's source position."""
    s = samples(spark, data_dir)
    v = F.col("value")
    order = [F.isnan(v).asc(), v.desc() if descending else v.asc(), F.col("t").asc()]
    ranked = ordinal(s, order, group=["signal_id"], name="rank")
    return ranked.select("signal_id", "rank", "t", "value")


def mask_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose value is an even whole number, renumbered k = 0.. per series."""
    s = samples(spark, data_dir).where(A.floor_remainder(F.col("value"), 2.0) == 0)
    ranked = ordinal(s, ["t"], group=["signal_id"], name="k")
    return ranked.select("signal_id", "t", "k", "value")


def take(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples at listed positions, list order and repeats kept; negative
    positions count from the end of the series."""
    sig = distinct_samples(read_table(spark, data_dir, "signals"))
    lengths = sig.groupBy("signal_id").agg((F.max("t") + 1).alias("L"))
    lists = (
        read_table(spark, data_dir, "index_lists")
        .where(F.col("kind") == "take")
        .dropDuplicates(["list_id", "pos"])
        .select("list_id", "pos", "signal_id", "i")
    )
    x = lists.join(lengths, "signal_id", "left")
    t = F.when((F.col("i") < 0) & F.col("L").isNotNull(), F.col("i") + F.col("L")).otherwise(F.col("i"))
    x = x.withColumn("t", t).withColumn(
        "in_range", F.coalesce((F.col("t") >= 0) & (F.col("t") < F.col("L")), F.lit(False))
    )
    vals = sig.select("signal_id", "t", F.col("value").alias("_v"))
    return x.join(vals, ["signal_id", "t"], "left").select(
        "list_id", "pos", "t", "in_range", F.when(F.col("in_range"), F.col("_v")).alias("v")
    )


# ------------------------------------------------ reference SQL (DuckDB dialect)

# distinct samples with a non-null value; NaN tests read ``[value][1]`` because DuckDB
# folds isnan(value) to false from Parquet statistics that record no NaN
SIGNAL_SAMPLES_CTE = """
S AS (SELECT DISTINCT signal_id, t, value FROM signals WHERE value IS NOT NULL)
"""

SIGNAL_PLUS_ONE_SQL = "WITH " + SIGNAL_SAMPLES_CTE + "SELECT signal_id, t, value + 1.0 AS v FROM S"

SIGNAL_SQRT_SQL = (
    "WITH " + SIGNAL_SAMPLES_CTE
    + "SELECT signal_id, t, CASE WHEN value < 0 THEN 'nan'::DOUBLE ELSE sqrt(value) END AS v FROM S"
)

SIGNAL_ABS_SQL = "WITH " + SIGNAL_SAMPLES_CTE + "SELECT signal_id, t, abs(value) AS v FROM S"

SIGNAL_FLOOR_MOD_2_SQL = (
    "WITH " + SIGNAL_SAMPLES_CTE
    + "SELECT signal_id, t, value - 2.0 * floor(value / 2.0) + 0.0 AS r FROM S"
)

SIGNAL_SIN_COS_SQL = "WITH " + SIGNAL_SAMPLES_CTE + "SELECT signal_id, t, sin(value) AS sin, cos(value) AS cos FROM S"

SIGNAL_ROW_VECTOR_SQL = (
    "WITH " + SIGNAL_SAMPLES_CTE + "SELECT signal_id, 0::BIGINT AS r, t AS c, value AS v FROM S"
)

SIGNAL_MAX_FIRST_SQL = "WITH " + SIGNAL_SAMPLES_CTE + """,
M AS (SELECT signal_id, max(value) AS mx FROM S GROUP BY signal_id)
SELECT S.signal_id, any_value(M.mx) AS value, min(S.t) AS t
FROM S JOIN M USING (signal_id) WHERE S.value = M.mx GROUP BY S.signal_id
"""

SIGNAL_MIN_FIRST_SQL = "WITH " + SIGNAL_SAMPLES_CTE + """,
M AS (SELECT signal_id,
             CASE WHEN bool_or(isnan([value][1])) THEN 'nan'::DOUBLE ELSE min(value) END AS mn
      FROM S GROUP BY signal_id)
SELECT S.signal_id, any_value(M.mn) AS value, min(S.t) AS t
FROM S JOIN M USING (signal_id)
WHERE (isnan(M.mn) AND isnan([S.value][1])) OR S.value = M.mn
GROUP BY S.signal_id
"""

SIGNAL_DISTINCT_RANKED_SQL = "WITH " + SIGNAL_SAMPLES_CTE + """,
U AS (SELECT DISTINCT signal_id, value + 0.0 AS value FROM S)
SELECT signal_id, (row_number() OVER (PARTITION BY signal_id ORDER BY isnan([value][1]), value) - 1)::BIGINT AS rank,
       value
FROM U
"""

SIGNAL_SORTED_POSITIONS_SQL = "WITH " + SIGNAL_SAMPLES_CTE + """
SELECT signal_id, (row_number() OVER (PARTITION BY signal_id ORDER BY isnan([value][1]), value, t) - 1)::BIGINT AS rank,
       t, value
FROM S
"""

SIGNAL_EVEN_SAMPLES_SQL = "WITH " + SIGNAL_SAMPLES_CTE + """
SELECT signal_id, t, (row_number() OVER (PARTITION BY signal_id ORDER BY t) - 1)::BIGINT AS k, value
FROM S WHERE NOT isnan([value][1]) AND value - 2.0 * floor(value / 2.0) = 0
"""

SIGNAL_TAKE_SQL = """
WITH D AS (SELECT DISTINCT signal_id, t, value FROM signals),
L AS (SELECT signal_id, max(t) + 1 AS len FROM D GROUP BY signal_id),
Q AS (SELECT DISTINCT list_id, pos, signal_id, i FROM index_lists WHERE kind = 'take'),
W AS (SELECT Q.list_id, Q.pos, Q.signal_id,
             CASE WHEN Q.i < 0 AND L.len IS NOT NULL THEN Q.i + L.len ELSE Q.i END AS t, L.len
      FROM Q LEFT JOIN L USING (signal_id))
SELECT W.list_id, W.pos, W.t, coalesce(W.t >= 0 AND W.t < W.len, false) AS in_range,
       CASE WHEN coalesce(W.t >= 0 AND W.t < W.len, false) THEN D.value END AS v
FROM W LEFT JOIN D ON D.signal_id = W.signal_id AND D.t = W.t
"""
