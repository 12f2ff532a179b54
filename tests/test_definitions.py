"""Test each SQL-expressible query against its SQL definition, using sample data mixed with edge-case rows."""

import pytest

from munipanel.definitions import load_sql_definition
from munipanel.plans.bronze import ingest, landing
from munipanel.plans.exploration import context, inequality, municipalities
from munipanel.plans.exploration import exams as exam_views
from munipanel.plans.feeds import exam_feed, weather
from munipanel.plans.gold import directory, panel, rollups, students
from munipanel.plans.municipal import features as panel_features
from munipanel.plans.quality import audits, layers
from munipanel.plans.questions import anomalies, connectivity, report
from munipanel.plans.silver import accesses, education, exams, survey
from munipanel.plans.staff import cleaning
from munipanel.plans.staff import features as staff_features
from munipanel.plans.students import features as student_features
from munipanel.plans.students import separation
from tests.support import assert_matches_sql

# These plans return a fixed set of rows regardless of the input data.
FIXED_SHAPE_PLANS = [
    audits.filter_audit,
    audits.parse_reject_audit,
    audits.null_profile,
    audits.duplicate_report,
    exam_views.internet_zone_scores,
    exam_views.exam_correlation_matrix,
    context.survey_group_mix,
    municipalities.panel_summary,
    connectivity.deprivation_within_quartiles,
    connectivity.score_correlate_ranking,
    connectivity.computer_gap_by_subject,
    anomalies.anomaly_profile,
    panel_features.feature_collinearity,
    separation.ranking_auc,
    cleaning.employee_summary,
    cleaning.employee_correlations,
]
OTHER_PLANS = [
    landing.landing_check,
    landing.header_slugs,
    landing.duplicate_files,
    ingest.bronze_access_rows,
    exams.silver_exams,
    accesses.silver_accesses,
    accesses.access_dedup_totals,
    survey.silver_survey,
    education.silver_education,
    rollups.exam_rollup,
    rollups.access_rollup,
    panel.gold_panel,
    students.student_panel,
    directory.municipality_directory,
    layers.panel_match_rates,
    exam_views.category_frequencies,
    exam_views.exam_score_summary,
    exam_views.score_histogram,
    exam_views.department_top_scores,
    context.yearly_access_trend,
    context.top_technologies,
    context.coverage_trend,
    municipalities.latest_league_table,
    municipalities.top_bottom_municipalities,
    municipalities.department_ranking_latest,
    municipalities.deprivation_quintiles,
    municipalities.speed_quartile_scores,
    municipalities.yearly_connectivity_gap,
    municipalities.rural_urban_levels,
    municipalities.deprivation_score_points,
    inequality.within_municipality_gaps,
    connectivity.internet_quartile_scores,
    connectivity.zone_internet_pivot,
    connectivity.high_low_internet_contrast,
    connectivity.coverage_vs_internet,
    anomalies.connected_low_scorers,
    anomalies.anomaly_departments,
    report.business_question_report,
    exam_feed.exam_api_load,
    exam_feed.api_score_breakdowns,
    weather.forecast_load,
    weather.city_weather_summary,
    weather.city_daily_forecast,
    weather.hourly_weather_profile,
    panel_features.panel_imputed_features,
    panel_features.panel_model_frame,
    student_features.exam_sample,
    student_features.student_feature_vectors,
    cleaning.employee_cleaning,
    staff_features.employee_features,
]


@pytest.mark.parametrize("query", FIXED_SHAPE_PLANS + OTHER_PLANS)
def test_query_matches_sql_definition(spark, messy_dir, query):
    assert_matches_sql(
        query(spark, messy_dir), load_sql_definition(query.__name__), messy_dir
    )


@pytest.mark.parametrize("query", FIXED_SHAPE_PLANS)
def test_fixed_shape_query_matches_sql_on_empty_input(spark, empty_dir, query):
    assert_matches_sql(
        query(spark, empty_dir), load_sql_definition(query.__name__), empty_dir
    )
