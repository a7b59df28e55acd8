"""Reference SQL (DuckDB dialect) for the jobs whose result it can state, keyed
by job name. Each statement runs over the stored tables registered as views
under their table names; tests compare the jobs with these statements."""

from tessella.plans import matrix_jobs as MJ
from tessella.plans import scoring as SC
from tessella.plans import signal_jobs as SJ
from tessella.plans import training as TR
from tessella.plans import vector_jobs as VJ

ORACLE_SQL: dict[str, str] = {
    "add_scalar": SJ.SIGNAL_PLUS_ONE_SQL,
    "sqrt": SJ.SIGNAL_SQRT_SQL,
    "abs": SJ.SIGNAL_ABS_SQL,
    "remainder": SJ.SIGNAL_FLOOR_MOD_2_SQL,
    "sin_cos": SJ.SIGNAL_SIN_COS_SQL,
    "unsqueeze": SJ.SIGNAL_ROW_VECTOR_SQL,
    "max_with_index": SJ.SIGNAL_MAX_FIRST_SQL,
    "min_with_index": SJ.SIGNAL_MIN_FIRST_SQL,
    "unique_values": SJ.SIGNAL_DISTINCT_RANKED_SQL,
    "sort_with_index": SJ.SIGNAL_SORTED_POSITIONS_SQL,
    "mask_filter": SJ.SIGNAL_EVEN_SAMPLES_SQL,
    "take": SJ.SIGNAL_TAKE_SQL,
    "load_tensor": VJ.CURRENT_TENSOR_SQL,
    "upsert_vectors": VJ.VALID_CURRENT_VECTORS_SQL,
    "shape_profile": VJ.VECTOR_PROFILE_SQL,
    "exp": VJ.TENSOR_EXP_SQL,
    "clamp": VJ.TENSOR_RELU_SQL,
    "sigmoid": VJ.TENSOR_SIGMOID_SQL,
    "apply_model_add_one": VJ.TENSOR_PLUS_ONE_SQL,
    "where_select": VJ.TENSOR_KEEP_OR_DOUBLE_SQL,
    "mask_and": VJ.TENSOR_BAND_MASK_SQL,
    "any_true": VJ.TENSOR_ANY_ABOVE_SQL,
    "all_true": VJ.TENSOR_ALL_ABOVE_SQL,
    "argmax": VJ.TENSOR_ARGMAX_SQL,
    "argmin": VJ.TENSOR_ARGMIN_SQL,
    "pick_per_row": VJ.TENSOR_PICK_LABEL_SQL,
    "convert_layout_rows_to_cells": VJ.TENSOR_CELLS_SQL,
    "diag_matrix": VJ.TENSOR_DIAGONAL_SQL,
    "element": VJ.TENSOR_ELEMENT_2_LAST_SQL,
    "slice": VJ.TENSOR_BLOCK_SQL,
    "axis_mean": VJ.TENSOR_AXIS_MEANS_SQL,
    "mean_vector_by_label": VJ.TENSOR_LABEL_MEANS_SQL,
    "broadcast_subtract": VJ.TENSOR_CENTERED_SQL,
    "gram_matrix": VJ.TENSOR_SCALED_GRAM_SQL,
    "elementwise_add": VJ.PAIR_SUM_SQL,
    "elementwise_subtract": VJ.PAIR_DIFFERENCE_SQL,
    "elementwise_multiply": VJ.PAIR_PRODUCT_SQL,
    "elementwise_divide": VJ.PAIR_QUOTIENT_SQL,
    "power": VJ.PAIR_ABS_POWER_SQL,
    "compare": VJ.PAIR_COMPARE_SQL,
    "dot": VJ.PAIR_DOT_SQL,
    "concat_columns": VJ.PAIR_CONCAT_SQL,
    "validate_matrix_cells": MJ.ACCEPTED_CELLS_SQL,
    "transpose": MJ.TRANSPOSED_CELLS_SQL,
    "flatten_all": MJ.FLAT_POSITIONS_SQL,
    "permute": MJ.SWAPPED_STACK_AXES_SQL,
    "reshape": MJ.RESHAPED_CELLS_SQL,
    "squeeze": MJ.SQUEEZED_SHAPES_SQL,
    "select_axis": MJ.FIRST_ROWS_SQL,
    "matmul": MJ.LEFT_TIMES_RIGHT_SQL,
    "batched_matmul": MJ.STACKED_PRODUCTS_SQL,
    "matrix_power": MJ.SQUARE_CUBED_SQL,
    "concat_rows": MJ.LEFT_OVER_RIGHT_T_SQL,
    "shared_matrix_gram": MJ.SHARED_COOCCURRENCE_SQL,
    "axis_sum": MJ.AXIS_SUMS_SQL,
    "gather_pairs": MJ.LISTED_CELLS_SQL,
    "score_embeddings_mlp": SC.FORMULA_MLP_SCORES_SQL,
    "validate_model_weights": TR.WEIGHT_COVERAGE_SQL,
}
