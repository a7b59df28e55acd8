"""Jobs over the stored matrices (cell layout): validation, patches, shape
operators, products, reductions and positional lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.arrays import ieee_pow, positions
from tessella.operators.linalg import cell_matmul, cell_matrix_power, sparse_gram
from tessella.sources import matrices as M
from tessella.sources.tables import read_table


def _load(spark: SparkSession, data_dir: str):
    catalog = read_table(spark, data_dir, "matrix_catalog")
    cells = read_table(spark, data_dir, "matrix_cells")
    return catalog, cells


def _accepted(spark, data_dir):
    catalog, cells = _load(spark, data_dir)
    return catalog, M.accepted_cells(catalog, cells)


def validate_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean cell table: newest non-null in-shape value per known cell."""
    catalog, cells = _load(spark, data_dir)
    return M.validate_matrix_cells(catalog, cells)


def apply_cell_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells changed by a winning patch with their old and new values."""
    catalog, cells = _load(spark, data_dir)
    return M.cell_changes(catalog, cells, read_table(spark, data_dir, "cell_patches"))


def matrix_cell_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct rejected cell row with its reason (unknown, out_of_shape,
    null_value, superseded)."""
    catalog, cells = _load(spark, data_dir)
    return M.cell_quarantine(catalog, cells)


def patch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected cell patches with the reason (unknown_matrix, out_of_shape, null_value, ambiguous)."""
    catalog = read_table(spark, data_dir, "matrix_catalog")
    return M.patch_quarantine(catalog, read_table(spark, data_dir, "cell_patches"))


def patched_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean cell table with every winning patch applied."""
    catalog, cells = _load(spark, data_dir)
    return M.patched_cells(catalog, cells, read_table(spark, data_dir, "cell_patches"))


# ------------------------------------------------------------ shape operators


def transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap i and j of every stored cell of each unstacked matrix."""
    _, acc = _accepted(spark, data_dir)
    return acc.where(F.col("n_batch") == 1).select(
        "matrix_id", F.col("j").alias("i"), F.col("i").alias("j"), "v"
    )


def reshape(spark: SparkSession, data_dir: str, new_rows: int | None = None, new_cols: int = -1) -> DataFrame:
    """Give each unstacked n×m matrix a new shape with the same row-major order.

    By default the new row count is the old column count and the column count
    is inferred, so n×m becomes m×n.
    """
    _, acc = _accepted(spark, data_dir)
    acc = acc.where(F.col("n_batch") == 1)
    size = F.col("n_rows") * F.col("n_cols")
    rows = F.col("n_cols") if new_rows is None else F.lit(new_rows).cast("bigint")
    if new_cols == -1:
        cols = (size / rows).cast("bigint")
    else:
        cols = F.lit(new_cols).cast("bigint")
    flat = F.col("i") * F.col("n_cols") + F.col("j")
    shaped = acc.withColumn("_q", cols).withColumn("_r", rows)
    check = F.when(F.col("_r") * F.col("_q") != size, F.raise_error(F.lit("reshape changes the element count")))
    return shaped.select(
        "matrix_id",
        F.coalesce(check.cast("bigint"), (flat / F.col("_q")).cast("bigint")).alias("i"),
        (flat % F.col("_q")).alias("j"),
        "v",
    )


def flatten_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matrix as one row-major vector: f = (b·n_rows + i)·n_cols + j."""
    _, acc = _accepted(spark, data_dir)
    f = (F.col("b") * F.col("n_rows") + F.col("i")) * F.col("n_cols") + F.col("j")
    return acc.select("matrix_id", f.cast("bigint").alias("f"), "v")


def permute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axes (batch, row, column) to (batch, column, row) for stacked matrices."""
    _, acc = _accepted(spark, data_dir)
    return acc.where(F.col("role").isin("stack_left", "stack_right")).select(
        "matrix_id", "b", F.col("j").alias("i"), F.col("i").alias("j"), "v"
    )


def squeeze(spark: SparkSession, data_dir: str, axis: int = 0) -> DataFrame:
    """Shape of every matrix with ``axis`` dropped when its size is 1."""
    catalog = read_table(spark, data_dir, "matrix_catalog")
    shape = F.array(F.col("n_batch").cast("bigint"), F.col("n_rows"), F.col("n_cols"))
    keep = F.when(
        shape[axis] == 1,
        F.filter(shape, lambda x, k: k != axis),
    ).otherwise(shape)
    return catalog.select("matrix_id", keep.alias("shape")).select(
        "matrix_id", F.size("shape").alias("rank"), "shape"
    )


def select_axis(spark: SparkSession, data_dir: str, r: int = 0) -> DataFrame:
    """Row ``r`` of every unstacked matrix as a dense vector (zeros included)."""
    catalog, acc = _accepted(spark, data_dir)
    mats = catalog.where((F.col("n_batch") == 1) & (F.col("n_rows") > r)).select("matrix_id", "n_cols")
    grid = mats.select("matrix_id", F.explode(positions(F.col("n_cols"))).alias("j"))
    row = acc.where((F.col("i") == r) & (F.col("b") == 0)).select("matrix_id", "j", "v")
    return grid.join(row, ["matrix_id", "j"], "left").select(
        "matrix_id", "j", F.coalesce(F.col("v"), F.lit(0.0)).alias("v")
    )


def _dense(pairs: Column, length: Column) -> Column:
    """The array of ``length`` values that ``pairs (at, v)``, sorted by ``at``, describe; gaps are 0."""
    def gap_and_value(pair: Column, k: Column) -> Column:
        before = F.coalesce(F.get(pairs, k - 1)["at"], F.lit(-1))
        return F.concat(F.array_repeat(F.lit(0.0), (pair["at"] - before - 1).cast("int")), F.array(pair["v"]))

    last = F.get(pairs, F.size(pairs) - 1)["at"]
    stored = F.concat(F.flatten(F.transform(pairs, gap_and_value)), F.array_repeat(F.lit(0.0), (length - last - 1).cast("int")))
    return F.coalesce(stored, F.array_repeat(F.lit(0.0), length.cast("int")))


def _sorted_pairs(at: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(at.alias("at"), F.col("v")))).alias("pairs")


def convert_layout_cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dense array per matrix row that has a stored cell; absent cells 0."""
    _, acc = _accepted(spark, data_dir)
    rows = acc.groupBy("matrix_id", "b", "i", "n_cols").agg(_sorted_pairs(F.col("j")))
    return rows.select("matrix_id", "b", "i", _dense(F.col("pairs"), F.col("n_cols")).alias("v"))


def flatten_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row-major vector per batch item of every stacked matrix."""
    catalog, acc = _accepted(spark, data_dir)
    stacked = F.col("role").isin("stack_left", "stack_right")
    items = catalog.where(stacked).select(
        "matrix_id", F.explode(positions(F.col("n_batch"), "int")).alias("b"),
        (F.col("n_rows") * F.col("n_cols")).alias("length"),
    )
    stored = acc.where(stacked).groupBy("matrix_id", "b").agg(_sorted_pairs(F.col("i") * F.col("n_cols") + F.col("j")))
    return items.join(stored, ["matrix_id", "b"], "left").select(
        "matrix_id", "b", _dense(F.col("pairs"), F.col("length")).alias("v"))


# ------------------------------------------------------------------ products


def _role(catalog: DataFrame, acc: DataFrame, role: str) -> DataFrame:
    shapes = catalog.where(F.col("role") == role)
    return M.dense_cells(shapes, acc.where(F.col("role") == role))


def matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """``left · right`` in every workspace, all cells of the product."""
    catalog, acc = _accepted(spark, data_dir)
    L = _role(catalog, acc, "left").select("set_id", "i", F.col("j").alias("k"), "v")
    R = _role(catalog, acc, "right").select("set_id", F.col("i").alias("k"), "j", "v")
    return cell_matmul(L, R, ["set_id"]).select("set_id", "i", "j", "v")


def batched_matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workspace and batch index t: ``stack_left[t] · stack_right[t]``."""
    catalog, acc = _accepted(spark, data_dir)
    ls = catalog.where(F.col("role") == "stack_left").select(
        "set_id", F.col("n_batch").alias("lb"), F.col("n_cols").alias("lm"))
    rs = catalog.where(F.col("role") == "stack_right").select(
        "set_id", F.col("n_batch").alias("rb"), F.col("n_rows").alias("rm"))
    bad = ls.join(rs, "set_id").where((F.col("lb") != F.col("rb")) | (F.col("lm") != F.col("rm")))
    if bad.limit(1).count():
        raise ValueError("stacked operands differ in batch count or inner size")
    P = _role(catalog, acc, "stack_left").select("set_id", "b", "i", F.col("j").alias("k"), "v")
    Q = _role(catalog, acc, "stack_right").select("set_id", "b", F.col("i").alias("k"), "j", "v")
    return cell_matmul(P, Q, ["set_id", "b"]).select("set_id", "b", "i", "j", "v")


def matrix_power(spark: SparkSession, data_dir: str, e: int = 3) -> DataFrame:
    """The square matrix of every workspace to the power ``e`` (dense products)."""
    catalog, acc = _accepted(spark, data_dir)
    shapes = catalog.where(F.col("role") == "square")
    S = M.dense_cells(shapes, acc.where(F.col("role") == "square")).select("set_id", "i", "j", "v")
    return cell_matrix_power(S, e, ["set_id"], shapes=shapes).select("set_id", "i", "j", "v")


def concat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workspace: left (n×m) above the transpose of right (m×p), all cells."""
    catalog, acc = _accepted(spark, data_dir)
    L = _role(catalog, acc, "left").select("set_id", "i", "j", "v")
    n = catalog.where(F.col("role") == "left").select("set_id", F.col("n_rows").alias("_n"))
    R = _role(catalog, acc, "right").join(n, "set_id").select(
        "set_id", (F.col("_n") + F.col("j")).alias("i"), F.col("i").alias("j"), "v"
    )
    return L.unionByName(R)


def shared_matrix_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column co-occurrence ``AᵀA`` of the large shared sparse matrix."""
    catalog, acc = _accepted(spark, data_dir)
    shared = catalog.where(F.col("role") == "single").select("matrix_id", "n_cols").collect()
    out = None
    for row in shared:
        cells = acc.where(F.col("matrix_id") == row["matrix_id"]).select("i", "j", "v")
        g = sparse_gram(cells, int(row["n_cols"]))
        out = g if out is None else out.unionByName(g)
    if out is None:
        return spark.createDataFrame([], "j bigint, k bigint, v double")
    return out


# ---------------------------------------------------------------- reductions


def axis_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column sums (axis 0), row sums (axis 1) and the total of unstacked matrices."""
    catalog, acc = _accepted(spark, data_dir)
    mats = catalog.where(F.col("n_batch") == 1)
    sums = (
        acc.where(F.col("n_batch") == 1)
        .groupingSets([["matrix_id", "j"], ["matrix_id", "i"], ["matrix_id"]], "matrix_id", "i", "j")
        .agg(F.sum("v").alias("s"), F.grouping("i").alias("over_i"), F.grouping("j").alias("over_j"))
        .select("matrix_id", F.when(F.col("over_i") + F.col("over_j") == 2, -1).otherwise(F.col("over_j").cast("int")).alias("axis"),
                F.coalesce("i", "j", F.lit(0)).alias("pos"), "s")
    )
    grid = (
        mats.select("matrix_id", F.lit(0).alias("axis"), F.explode(positions(F.col("n_cols"))).alias("pos"))
        .unionByName(mats.select("matrix_id", F.lit(1).alias("axis"), F.explode(positions(F.col("n_rows"))).alias("pos")))
        .unionByName(mats.select("matrix_id", F.lit(-1).alias("axis"), F.lit(0).cast("bigint").alias("pos")))
    )
    return grid.join(sums, ["matrix_id", "axis", "pos"], "left").select(
        "matrix_id", "axis", "pos", F.coalesce("s", F.lit(0.0)).alias("s"))


def matrix_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest value with their lowest positions: per column (axis 0),
    per row (axis 1) and over every whole matrix (axis -1), absent cells being zeros.

    The lowest absent cell of a row or column is its first cell or follows a stored
    one. Zeros are filled in only there, so a sparse matrix stays sparse.
    """
    catalog, acc = _accepted(spark, data_dir)
    item = ["matrix_id", "b", "n_cols"]
    shapes = catalog.where("n_rows > 0 and n_cols > 0").select(
        "matrix_id", "n_rows", "n_cols", F.explode(positions(F.col("n_batch"), "int")).alias("b"))
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("double").alias("v")
    edges = shapes.select(*item, zero.alias("i"), F.explode(positions(F.col("n_cols"))).alias("j"), none).unionByName(
        shapes.select(*item, F.explode(positions(F.col("n_rows"))).alias("i"), zero.alias("j"), none))
    near = acc.select(*item, "n_rows", F.inline(F.array(
        F.struct("i", "j", "v"), F.struct((F.col("i") + 1).alias("i"), "j", none), F.struct("i", (F.col("j") + 1).alias("j"), none))))
    cells = near.where("i < n_rows and j < n_cols").drop("n_rows").unionByName(edges)
    # Adding 0.0 turns -0.0 into 0.0.
    cells = cells.groupBy(*item, "i", "j").agg((F.coalesce(F.max("v"), F.lit(0.0)) + F.lit(0.0)).alias("v"))
    cells = cells.withColumn("at", F.col("i") * F.col("n_cols") + F.col("j"))
    found = cells.groupingSets([[*item, "j"], [*item, "i"], item], *item, "i", "j").agg(
        F.min(F.struct("v", "at")).alias("low"), F.max(F.struct("v", (-F.col("at")).alias("at"))).alias("high"),
        F.grouping("i").alias("over_i"), F.grouping("j").alias("over_j"))
    axis = F.when(F.col("over_i") + F.col("over_j") == 2, -1).otherwise(F.col("over_j").cast("int"))

    def place(at: Column) -> Column:
        return F.when(F.col("axis") == 0, F.floor(at / F.col("n_cols"))).when(F.col("axis") == 1, at % F.col("n_cols")).otherwise(at)

    nan = F.isnan("high.v")  # NaN sorts above all numbers
    return found.withColumn("axis", axis).select(
        "matrix_id", "b", "axis", F.coalesce("i", "j", zero).alias("pos"),
        F.when(nan, F.col("high.v")).otherwise(F.col("low.v")).alias("min_v"),
        place(F.when(nan, -F.col("high.at")).otherwise(F.col("low.at"))).alias("min_at"),
        F.col("high.v").alias("max_v"), place(-F.col("high.at")).alias("max_at"))


def broadcast_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """``|left| ^ e`` in every workspace, where the first column of ``right``, laid out
    as one row of exponents, is stretched over all rows of ``left``."""
    catalog, acc = _accepted(spark, data_dir)
    both = catalog.where("role = 'right'").select("set_id")
    exponents = acc.where("role = 'right' and j = 0").select("set_id", F.col("i").alias("j"), F.col("v").alias("e"))
    left = _role(catalog, acc, "left").select("set_id", "i", "j", "v").join(both, "set_id", "left_semi")
    return left.join(exponents, ["set_id", "j"], "left").select(
        "set_id", "i", "j", ieee_pow(F.abs("v"), F.coalesce("e", F.lit(0.0))).alias("v"))


# ---------------------------------------------------------- positional lookup


def gather_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One matrix element per listed (row, column) pair, in list order, repeats kept;
    negative positions count from the end; out-of-shape positions give null."""
    catalog, cells = _load(spark, data_dir)
    lists = read_table(spark, data_dir, "index_lists").where(F.col("kind").isin("pairs", "per_row"))
    lists = lists.dropDuplicates(["list_id", "pos"]).select("list_id", "pos", "matrix_id", "i", "j")
    shp = catalog.select("matrix_id", "n_rows", "n_cols")
    x = lists.join(shp, "matrix_id", "left")
    wi = F.when(F.col("i") < 0, F.col("i") + F.col("n_rows")).otherwise(F.col("i"))
    wj = F.when(F.col("j") < 0, F.col("j") + F.col("n_cols")).otherwise(F.col("j"))
    x = x.select("list_id", "pos", "matrix_id", F.coalesce(wi, F.col("i")).alias("i"),
                 F.coalesce(wj, F.col("j")).alias("j"), "n_rows", "n_cols")
    inside = F.coalesce(
        F.col("i").between(0, F.col("n_rows") - 1) & F.col("j").between(0, F.col("n_cols") - 1), F.lit(False)
    )
    x = x.withColumn("in_range", inside).withColumn("b", F.lit(0))
    listed = cells.join(x.where("in_range").select(*M.CELL), M.CELL, "left_semi")  # before versions are compared
    vals = M.accepted_cells(catalog, listed).select(*M.CELL, F.col("v").alias("_v"))
    return x.join(vals, M.CELL, "left").select(
        "list_id", "pos", "i", "j", "in_range",
        F.when(F.col("in_range"), F.coalesce(F.col("_v"), F.lit(0.0))).alias("v"),
    )


# ------------------------------------------------ reference SQL (DuckDB dialect)

# accepted cells: newest non-null in-shape value per known cell, with its shape
ACCEPTED_CELLS_CTE = """
D AS (SELECT DISTINCT matrix_id, b, i, j, v, written_at FROM matrix_cells),
K AS (SELECT D.*, c.set_id, c.role, c.n_batch, c.n_rows, c.n_cols
      FROM D JOIN matrix_catalog c USING (matrix_id)
      WHERE b BETWEEN 0 AND c.n_batch - 1 AND i BETWEEN 0 AND c.n_rows - 1
        AND j BETWEEN 0 AND c.n_cols - 1 AND v IS NOT NULL),
A AS (SELECT * FROM K QUALIFY row_number() OVER (PARTITION BY matrix_id, b, i, j ORDER BY written_at DESC) = 1)
"""

# dense cells of every matrix (absent cells 0)
DENSE_CELLS_CTE = ACCEPTED_CELLS_CTE + """,
G AS (SELECT c.matrix_id, c.set_id, c.role, bb.b::INT AS b, ii.i, jj.j
      FROM matrix_catalog c, range(c.n_batch) bb(b), range(c.n_rows) ii(i), range(c.n_cols) jj(j)
      WHERE c.role <> 'single'),
DN AS (SELECT G.matrix_id, G.set_id, G.role, G.b, G.i, G.j, coalesce(A.v, 0.0) AS v
       FROM G LEFT JOIN A ON A.matrix_id = G.matrix_id AND A.b = G.b AND A.i = G.i AND A.j = G.j)
"""

ACCEPTED_CELLS_SQL = "WITH " + ACCEPTED_CELLS_CTE + "SELECT matrix_id, b, i, j, v FROM A"

TRANSPOSED_CELLS_SQL = (
    "WITH " + ACCEPTED_CELLS_CTE + "SELECT matrix_id, j AS i, i AS j, v FROM A WHERE n_batch = 1"
)

FLAT_POSITIONS_SQL = (
    "WITH " + ACCEPTED_CELLS_CTE
    + "SELECT matrix_id, ((b * n_rows + i) * n_cols + j)::BIGINT AS f, v FROM A"
)

SWAPPED_STACK_AXES_SQL = (
    "WITH " + ACCEPTED_CELLS_CTE
    + "SELECT matrix_id, b, j AS i, i AS j, v FROM A WHERE role IN ('stack_left', 'stack_right')"
)

RESHAPED_CELLS_SQL = "WITH " + ACCEPTED_CELLS_CTE + """
SELECT matrix_id, ((i * n_cols + j) // n_rows)::BIGINT AS i, ((i * n_cols + j) % n_rows)::BIGINT AS j, v
FROM A WHERE n_batch = 1
"""

SQUEEZED_SHAPES_SQL = """
SELECT matrix_id,
       CASE WHEN n_batch = 1 THEN 2 ELSE 3 END AS rank,
       CASE WHEN n_batch = 1 THEN [n_rows, n_cols] ELSE [n_batch::BIGINT, n_rows, n_cols] END AS shape
FROM matrix_catalog
"""

FIRST_ROWS_SQL = "WITH " + ACCEPTED_CELLS_CTE + """
SELECT c.matrix_id, jj.j AS j, coalesce(A.v, 0.0) AS v
FROM matrix_catalog c CROSS JOIN range(c.n_cols) jj(j)
LEFT JOIN A ON A.matrix_id = c.matrix_id AND A.b = 0 AND A.i = 0 AND A.j = jj.j
WHERE c.n_batch = 1 AND c.n_rows > 0
"""

LEFT_TIMES_RIGHT_SQL = "WITH " + DENSE_CELLS_CTE + """
SELECT L.set_id, L.i, R.j, sum(L.v * R.v) AS v
FROM DN L JOIN DN R ON L.set_id = R.set_id AND L.role = 'left' AND R.role = 'right' AND L.j = R.i
GROUP BY L.set_id, L.i, R.j
"""

STACKED_PRODUCTS_SQL = "WITH " + DENSE_CELLS_CTE + """
SELECT P.set_id, P.b, P.i, Q.j, sum(P.v * Q.v) AS v
FROM DN P JOIN DN Q ON P.set_id = Q.set_id AND P.role = 'stack_left' AND Q.role = 'stack_right'
  AND P.b = Q.b AND P.j = Q.i
GROUP BY P.set_id, P.b, P.i, Q.j
"""

SQUARE_CUBED_SQL = "WITH " + DENSE_CELLS_CTE + """,
S AS (SELECT set_id, i, j, v FROM DN WHERE role = 'square'),
S2 AS (SELECT a.set_id, a.i, b.j, sum(a.v * b.v) AS v FROM S a JOIN S b
       ON a.set_id = b.set_id AND a.j = b.i GROUP BY a.set_id, a.i, b.j)
SELECT a.set_id, a.i, b.j, sum(a.v * b.v) AS v FROM S a JOIN S2 b
ON a.set_id = b.set_id AND a.j = b.i GROUP BY a.set_id, a.i, b.j
"""

LEFT_OVER_RIGHT_T_SQL = "WITH " + DENSE_CELLS_CTE + """,
N AS (SELECT set_id, n_rows AS n FROM matrix_catalog WHERE role = 'left')
SELECT set_id, i, j, v FROM DN WHERE role = 'left'
UNION ALL
SELECT DN.set_id, N.n + DN.j AS i, DN.i AS j, DN.v FROM DN JOIN N USING (set_id) WHERE DN.role = 'right'
"""

SHARED_COOCCURRENCE_SQL = "WITH " + ACCEPTED_CELLS_CTE + """,
Z AS (SELECT i, j, v FROM A WHERE role = 'single' AND v <> 0)
SELECT a.j AS j, b.j AS k, sum(a.v * b.v) AS v FROM Z a JOIN Z b ON a.i = b.i GROUP BY a.j, b.j
"""

AXIS_SUMS_SQL = "WITH " + ACCEPTED_CELLS_CTE + """,
M AS (SELECT matrix_id, n_rows, n_cols FROM matrix_catalog WHERE n_batch = 1)
SELECT M.matrix_id, 0 AS axis, jj.j AS pos, coalesce(sum(A.v), 0.0) AS s
FROM M CROSS JOIN range(M.n_cols) jj(j) LEFT JOIN A ON A.matrix_id = M.matrix_id AND A.j = jj.j
GROUP BY M.matrix_id, jj.j
UNION ALL
SELECT M.matrix_id, 1, ii.i, coalesce(sum(A.v), 0.0)
FROM M CROSS JOIN range(M.n_rows) ii(i) LEFT JOIN A ON A.matrix_id = M.matrix_id AND A.i = ii.i
GROUP BY M.matrix_id, ii.i
UNION ALL
SELECT M.matrix_id, -1, 0::BIGINT, coalesce(sum(A.v), 0.0)
FROM M LEFT JOIN A ON A.matrix_id = M.matrix_id GROUP BY M.matrix_id
"""

LISTED_CELLS_SQL = "WITH " + ACCEPTED_CELLS_CTE + """,
Q AS (SELECT DISTINCT list_id, pos, matrix_id, i, j FROM index_lists WHERE kind IN ('pairs', 'per_row')),
W AS (SELECT Q.list_id, Q.pos, Q.matrix_id,
             CASE WHEN Q.i < 0 AND c.n_rows IS NOT NULL THEN Q.i + c.n_rows ELSE Q.i END AS i,
             CASE WHEN Q.j < 0 AND c.n_cols IS NOT NULL THEN Q.j + c.n_cols ELSE Q.j END AS j,
             c.n_rows, c.n_cols
      FROM Q LEFT JOIN matrix_catalog c USING (matrix_id))
SELECT W.list_id, W.pos, W.i, W.j,
       coalesce(W.i BETWEEN 0 AND W.n_rows - 1 AND W.j BETWEEN 0 AND W.n_cols - 1, false) AS in_range,
       CASE WHEN coalesce(W.i BETWEEN 0 AND W.n_rows - 1 AND W.j BETWEEN 0 AND W.n_cols - 1, false)
            THEN coalesce(A.v, 0.0) END AS v
FROM W LEFT JOIN A ON A.matrix_id = W.matrix_id AND A.b = 0 AND A.i = W.i AND A.j = W.j
"""
