"""Each job against its reference SQL, on the sf0.01 tables and on the small odd tables."""

import pytest

from larder.jobs import cleaning as c
from tests.compare import assert_same

CASES = [
    (c.valid_code_rows, c.VALID_CODE_ROWS_SQL),
    (c.dedup_by_code, c.DEDUP_BY_CODE_SQL),
    (c.cast_dump_columns, c.CAST_DUMP_COLUMNS_SQL),
    (c.drop_incomplete, c.DROP_INCOMPLETE_SQL),
    (c.non_negative_rows, c.NON_NEGATIVE_ROWS_SQL),
    (c.not_all_zero, c.NOT_ALL_ZERO_SQL),
    (c.sugar_within_carbs, c.SUGAR_WITHIN_CARBS_SQL),
    (c.macro_sum_bound, c.MACRO_SUM_BOUND_SQL),
    (c.clean_products, c.CLEAN_PRODUCTS_SQL),
    (c.cleaning_funnel, c.CLEANING_FUNNEL_SQL),
    (c.quarantine_rejected_rows, c.QUARANTINE_REJECTED_ROWS_SQL),
    (c.code_conflicts, c.CODE_CONFLICTS_SQL),
    (c.top_repeated_codes, c.TOP_REPEATED_CODES_SQL),
    (c.unparsable_numbers, c.UNPARSABLE_NUMBERS_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


from larder.jobs import predictions as p

PRED_CASES = [
    (p.predictions_with_features, p.PREDICTIONS_WITH_FEATURES_SQL),
    (p.cluster_sizes, p.CLUSTER_SIZES_SQL),
    (p.cluster_profiles, p.CLUSTER_PROFILES_SQL),
    (p.prediction_coverage, p.PREDICTION_COVERAGE_SQL),
    (p.unscored_products, p.UNSCORED_PRODUCTS_SQL),
    (p.run_label_crosstab, p.RUN_LABEL_CROSSTAB_SQL),
    (p.unknown_run_batches, p.UNKNOWN_RUN_BATCHES_SQL),
    (p.already_saved_runs, p.ALREADY_SAVED_RUNS_SQL),
    (p.parse_batch_rows, p.PARSE_BATCH_ROWS_SQL),
    (p.duplicate_prediction_codes, p.DUPLICATE_PREDICTION_CODES_SQL),
    (p.append_prediction_batches, p.APPEND_PREDICTION_BATCHES_SQL),
    (p.delete_runs_cascade, p.DELETE_RUNS_CASCADE_SQL),
    (p.export_run_predictions, p.EXPORT_RUN_PREDICTIONS_SQL),
    (p.complete_features, p.COMPLETE_FEATURES_SQL),
    (p.first_n_features, p.FIRST_N_FEATURES_SQL),
    (p.table_row_counts, p.TABLE_ROW_COUNTS_SQL),
    (p.feature_constraint_violations, p.FEATURE_CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", PRED_CASES, ids=[j.__name__ for j, _ in PRED_CASES])
def test_prediction_job_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


MORE_ADDED = [
    (p.stale_predictions_by_month, p.STALE_PREDICTIONS_BY_MONTH_SQL),
    (p.label_stability, p.LABEL_STABILITY_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", MORE_ADDED, ids=[j.__name__ for j, _ in MORE_ADDED])
def test_more_added_jobs_match_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
