"""Tests that every job handles empty input by returning its expected row count or raising TrainingError."""

from concurrent.futures import ThreadPoolExecutor

from forecourt.cli import all_jobs
from forecourt.errors import TrainingError
from forecourt.sources.tables import SCHEMAS
from tests.helpers import add_tables
from tests.made_up import make_saved_model

FIXED_ROW_COUNTS = {
    "company_support": 7,
    "compare_saved_models": 1,
    "drop_audit": 6,
    "feature_correlations": 10,
    "name_reduction_report": 1,
    "price_skew_report": 2,
    "raw_column_profile": 6,
    "reconcile_with_trusted": 1,
    "tune_encoder_smoothing": 6,
}
JOBS_REQUIRING_TRAINING_ROWS = """
    actual_vs_predicted_grid bootstrap_error_intervals diagnostic_plot_sample error_by_company
    error_histogram evaluate_price_model explain_nonlinear_quotes feature_ablation fit_by_side
    holdout_predictions impute_missing_fuel influence_trimmed_model lasso_price_models log_scale_r2
    nonlinear_price_model promote_model_if_better quote_intervals repost_leakage
    residuals_by_price_band retrain_and_score retransformation_bias robust_price_model
    run_all_stages train_price_model training_influence worst_predictions
""".split()


def test_all_jobs_handle_empty_tables(spark, tmp_path):
    data_dir = add_tables(
        tmp_path, **{**dict.fromkeys(SCHEMAS, []), **make_saved_model(1)}
    )

    def count_output_rows(job):
        try:
            return len(job(spark, data_dir).collect())
        except TrainingError:
            return "refused"

    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(
            zip(
                all_jobs(),
                pool.map(count_output_rows, all_jobs().values()),
                strict=True,
            )
        )
    expected = FIXED_ROW_COUNTS | dict.fromkeys(JOBS_REQUIRING_TRAINING_ROWS, "refused")
    assert {name: count for name, count in row_counts.items() if count} == expected
