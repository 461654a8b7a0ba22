"""Spark jobs against independent DuckDB formulations on the smallest tables."""

import pytest

from sparkvault.plans import declarations_sql as S
from sparkvault.plans import households as H
from sparkvault.plans import households_sql as HS
from sparkvault.plans import reports as R
from sparkvault.plans import reports_sql as RS
from sparkvault.plans import warehouse as W
from sparkvault.streaming import jobs as ST
from tests.compare import assert_same_rows, duck

CASES = {
    "consolidate_feeds": (W.consolidate_feeds, S.CONSOLIDATE_FEEDS_SQL),
    "merge_asset_feeds": (W.merge_asset_feeds, S.MERGE_ASSET_FEEDS_SQL),
    "build_vault": (W.build_vault, S.BUILD_VAULT_SQL),
    "dashboard_mart": (W.dashboard_mart, S.DASHBOARD_MART_SQL),
    "publish_mart_view": (W.publish_mart_view, S.DASHBOARD_MART_SQL),
    "write_bucketed_vault": (W.write_bucketed_vault, S.DASHBOARD_MART_SQL),
    "vault_etl_run": (W.vault_etl_run, S.VAULT_ETL_RUN_SQL),
    "point_in_time_mart": (W.point_in_time_mart, S.POINT_IN_TIME_MART_SQL),
    "vault_h_person": (W.vault_h_person, S.VAULT_H_PERSON_SQL),
    "vault_h_declaration": (W.vault_h_declaration, S.VAULT_H_DECLARATION_SQL),
    "vault_h_asset": (W.vault_h_asset, S.VAULT_H_ASSET_SQL),
    "vault_s_person": (W.vault_s_person, S.VAULT_S_PERSON_SQL),
    "vault_s_declaration": (W.vault_s_declaration, S.VAULT_S_DECLARATION_SQL),
    "vault_s_asset_own_realty": (W.vault_s_asset_own_realty, S.VAULT_S_ASSET_OWN_REALTY_SQL),
    "vault_s_asset_use_realty": (W.vault_s_asset_use_realty, S.VAULT_S_ASSET_USE_REALTY_SQL),
    "vault_s_asset_car": (W.vault_s_asset_car, S.VAULT_S_ASSET_CAR_SQL),
    "vault_l_person_declaration": (W.vault_l_person_declaration,
                                   S.VAULT_L_PERSON_DECLARATION_SQL),
    "vault_l_declaration_asset": (W.vault_l_declaration_asset,
                                  S.VAULT_L_DECLARATION_ASSET_SQL),
    "wide_coverage_counts": (R.wide_coverage_counts, RS.WIDE_COVERAGE_COUNTS_SQL),
    "income_quartile_report": (R.income_quartile_report, RS.INCOME_QUARTILE_REPORT_SQL),
    "monthly_income_value_counts": (R.monthly_income_value_counts,
                                    RS.MONTHLY_INCOME_VALUE_COUNTS_SQL),
    "position_dictionary": (W.position_dictionary, RS.POSITION_DICTIONARY_SQL),
    "agency_dictionary": (W.agency_dictionary, RS.AGENCY_DICTIONARY_SQL),
    "family_roles": (R.family_roles, RS.FAMILY_ROLES_SQL),
    "latest_satellite_rows": (R.latest_satellite_rows, RS.LATEST_SATELLITE_ROWS_SQL),
    "parsed_areas": (R.parsed_areas, RS.PARSED_AREAS_SQL),
    "foreign_property_flags": (R.foreign_property_flags, RS.FOREIGN_PROPERTY_FLAGS_SQL),
    "feed_heads": (R.feed_heads, RS.FEED_HEADS_SQL),
    "duplicate_feed_records": (R.duplicate_feed_records, RS.DUPLICATE_FEED_RECORDS_SQL),
    "validity_intervals": (R.validity_intervals, RS.VALIDITY_INTERVALS_SQL),
    "late_record_counts": (R.late_record_counts, RS.LATE_RECORD_COUNTS_SQL),
    "income_corrections": (R.income_corrections, RS.INCOME_CORRECTIONS_SQL),
    "year_over_year_income_change": (R.year_over_year_income_change,
                                     RS.YEAR_OVER_YEAR_INCOME_CHANGE_SQL),
    "property_kind_area_stats": (R.property_kind_area_stats,
                                 RS.PROPERTY_KIND_AREA_STATS_SQL),
    "agency_name_variants": (R.agency_name_variants, RS.AGENCY_NAME_VARIANTS_SQL),
    "declaration_asset_totals": (W.declaration_asset_totals,
                                 RS.DECLARATION_ASSET_TOTALS_SQL),
    "split_asset_key": (W.split_asset_key, RS.SPLIT_ASSET_KEY_SQL),
    "check_not_null": (W.check_not_null, RS.CHECK_NOT_NULL_SQL),
    "asset_key_skew": (W.asset_key_skew, RS.ASSET_KEY_SKEW_SQL),
    "person_key_fragmentation": (W.person_key_fragmentation,
                                 RS.PERSON_KEY_FRAGMENTATION_SQL),
    "income_band_counts": (R.income_band_counts, RS.INCOME_BAND_COUNTS_SQL),
    "agency_asset_summary": (R.agency_asset_summary, RS.AGENCY_ASSET_SUMMARY_SQL),
    "foreign_property_share": (R.foreign_property_share, RS.FOREIGN_PROPERTY_SHARE_SQL),
    "income_quartiles_by_ministry_year": (R.income_quartiles_by_ministry_year,
                                          RS.INCOME_QUARTILES_BY_MINISTRY_YEAR_SQL),
    "top_earners_per_ministry": (R.top_earners_per_ministry,
                                 RS.TOP_EARNERS_PER_MINISTRY_SQL),
    "income_bands_by_group": (R.income_bands_by_group, RS.INCOME_BANDS_BY_GROUP_SQL),
    "sink_csv_roundtrip": (W.sink_csv_roundtrip, S.SINK_CSV_ROUNDTRIP_SQL),
    "serving_mart": (W.serving_mart, S.SERVING_MART_SQL),
    "stage_person": (W.stage_person, S.STAGE_PERSON_SQL),
    "stage_declaration": (W.stage_declaration, S.STAGE_DECLARATION_SQL),
    "stage_assets": (W.stage_assets, S.STAGE_ASSETS_SQL),
    "stage_person_natural": (W.stage_person_natural, S.STAGE_PERSON_NATURAL_SQL),
    "stage_declaration_natural": (W.stage_declaration_natural,
                                  S.STAGE_DECLARATION_NATURAL_SQL),
    "legacy_positional_links": (W.legacy_positional_links, S.LEGACY_POSITIONAL_LINKS_SQL),
    "display_labels": (R.display_labels, S.DISPLAY_LABELS_SQL),
    "resolve_officials": (H.resolve_officials, HS.RESOLVE_OFFICIALS_SQL),
    "household_asset_changes": (H.household_asset_changes, HS.HOUSEHOLD_ASSET_CHANGES_SQL),
    "reconcile_vault_with_feeds": (W.reconcile_vault_with_feeds, RS.RECONCILE_VAULT_WITH_FEEDS_SQL),
    "publication_stream_counts": (ST.publication_stream_counts,
                                  RS.PUBLICATION_STREAM_COUNTS_SQL),
    "declaration_satellite_history": (ST.declaration_satellite_history,
                                      RS.DECLARATION_SATELLITE_HISTORY_SQL),
}


@pytest.fixture(scope="module")
def con(small_root):
    return duck(small_root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_root, con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_root), con, sql)
