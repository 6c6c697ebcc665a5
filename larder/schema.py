"""Names and limits of the nutrition preset.

The feature order below is the vector order used by scaling, K-Means and every saved model.
"""

# The seven per-100 g nutrition features, in vector order.
FEATURES = [
    "energy_kcal_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
]

# Header spelling of the same seven features in raw tab-separated exports, in vector order.
RAW_FEATURE_NAMES = [
    "energy-kcal_100g",
    "fat_100g",
    "saturated-fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
]

# Raw header name -> stored column name.
RAW_RENAMES = dict(zip(RAW_FEATURE_NAMES, FEATURES))

KEY = "code"
MAX_KEY_LENGTH = 64
MACRO_SUM_BOUND = 100.0
MACRO_PARTS = ["fat_100g", "carbohydrates_100g", "proteins_100g"]

# Ordered cleaning steps; position 0 is the untouched input.
CLEANING_STEPS = ["raw", "duplicates", "nulls", "negative", "zeros", "sugar_gt_carbs", "macro_sum"]

RUN_COMMANDS = ["train", "predict"]
RUN_STATUSES = ["RUNNING", "SUCCESS", "FAILED"]
FINISH_STATUSES = ["SUCCESS", "FAILED"]
MAX_SCALER_PATH = 500
MAX_ERROR_MESSAGE = 1000

DEFAULT_SEED = 42
DEFAULT_K_MIN = 2
DEFAULT_K_MAX = 10
DEFAULT_MAX_ROWS = 500_000

_FEATURE_DDL = ", ".join(f"{f} double" for f in FEATURES)

# Column layout of the stored tables (DDL), used to read them back with fixed types.
TABLE_SCHEMAS = {
    "feature_rows": f"product_id bigint, code string, {_FEATURE_DDL}",
    "predictions": "run_id bigint, code string, cluster_id int",
    "fitted_models": "run_id bigint, kind string, slot int, vals array<double>",
    "run_events": (
        "seq bigint, run_id bigint, command string, status string, event_at timestamp_ntz, "
        "rows_in bigint, best_k int, best_silhouette double, params string, scaler_path string, "
        "error_message string"
    ),
}
