"""Every query with expected-result SQL returns exactly what the SQL returns, on clean and odd tables."""

from __future__ import annotations

import pytest

from starmart.plans import audits, listening, query_tables, rental, rental_checks, star
from tests.compare import assert_same_rows

# (name, query function of (spark, folder), expected-result SQL, result is ordered)
CASES = [
    ("plays_per_month", listening.run_plays_per_month, listening.PLAYS_PER_MONTH_SQL, True),
    ("plays_by_hour_weekday", listening.run_plays_by_hour_weekday, listening.PLAYS_BY_HOUR_WEEKDAY_SQL, False),
    ("plays_rollup_level_gender", listening.run_plays_rollup_level_gender, listening.PLAYS_ROLLUP_LEVEL_GENDER_SQL, False),
    ("user_listening_profile", listening.run_user_listening_profile, listening.USER_LISTENING_PROFILE_SQL, False),
    ("plays_by_state", listening.run_plays_by_state, listening.PLAYS_BY_STATE_SQL, False),
    ("monthly_downgrades", listening.run_monthly_downgrades, listening.MONTHLY_DOWNGRADES_SQL, False),
    ("users_level_changes", listening.run_users_level_changes, listening.USERS_LEVEL_CHANGES_SQL, False),
    ("paying_users", listening.run_paying_users, listening.PAYING_USERS_SQL, False),
    ("user_retention_cohorts", listening.run_user_retention_cohorts, listening.USER_RETENTION_COHORTS_SQL, False),
    ("session_gap_sessions", listening.run_session_gap_sessions, listening.SESSION_GAP_SESSIONS_SQL, False),
    ("matched_plays", listening.run_matched_plays, listening.MATCHED_PLAYS_SQL, False),
    ("artist_monthly_audience", listening.run_artist_monthly_audience, listening.ARTIST_MONTHLY_AUDIENCE_SQL, False),
    ("top_songs_per_month", listening.run_top_songs_per_month, listening.TOP_SONGS_PER_MONTH_SQL, False),
    ("songs_listened", listening.run_songs_listened, listening.SONGS_LISTENED_SQL, False),
    ("session_songs_star", listening.run_session_songs_star, listening.SESSION_SONGS_STAR_SQL, True),
    ("stage_events", star.run_stage_events, star.STAGE_EVENTS_SQL, False),
    ("stage_songs", star.run_stage_songs, star.STAGE_SONGS_SQL, False),
    ("dim_song", star.run_dim_song, star.DIM_SONG_SQL, False),
    ("dim_artist", star.run_dim_artist, star.DIM_ARTIST_SQL, False),
    ("dim_artist_variants", star.run_dim_artist_variants, star.ARTIST_VARIANTS_SQL, False),
    ("dim_user", star.run_dim_user, star.DIM_USER_SQL, False),
    ("dim_user_all_variants", star.run_dim_user_variants, star.DIM_USER_VARIANTS_SQL, False),
    ("dim_time", star.run_dim_time, star.DIM_TIME_SQL, False),
    ("songplay_surrogate_ids", star.run_songplay_surrogate_ids, star.SONGPLAY_SURROGATE_IDS_SQL, False),
    ("song_match_tiered", star.run_song_match_tiered, star.SONG_MATCH_TIERED_SQL, False),
    ("song_match_first", star.run_song_match_first, star.SONG_MATCH_FIRST_SQL, False),
    ("song_match_exact", star.run_song_match_exact, star.SONG_MATCH_EXACT_SQL, False),
    ("song_match_title_artist", star.run_song_match_title_artist, star.SONG_MATCH_TITLE_ARTIST_SQL, False),
    ("session_item_table", query_tables.run_session_item_table, query_tables.SESSION_ITEM_TABLE_SQL, False),
    ("user_session_table", query_tables.run_user_session_table, query_tables.USER_SESSION_TABLE_SQL, False),
    ("song_listener_table", query_tables.run_song_listener_table, query_tables.SONG_LISTENER_TABLE_SQL, False),
    ("session_item", query_tables.run_session_item, query_tables.SESSION_ITEM_SQL, False),
    ("session_playlist", query_tables.run_session_playlist, query_tables.SESSION_PLAYLIST_SQL, True),
    ("song_listeners", query_tables.run_song_listeners, query_tables.SONG_LISTENERS_SQL, False),
    ("table_counts", audits.run_table_counts, audits.TABLE_COUNTS_SQL, False),
    ("source_totals", audits.run_source_totals, audits.SOURCE_TOTALS_SQL, False),
    ("warehouse_totals", audits.run_warehouse_totals, audits.WAREHOUSE_TOTALS_SQL, False),
    ("match_coverage", audits.run_match_coverage, audits.MATCH_COVERAGE_SQL, False),
    ("unmatched_plays", audits.run_unmatched_plays, audits.UNMATCHED_PLAYS_SQL, False),
    ("whitespace_audit", audits.run_whitespace_audit, audits.WHITESPACE_AUDIT_SQL, False),
    ("duplicate_song_ids", audits.run_duplicate_song_ids, audits.DUPLICATE_SONG_IDS_SQL, False),
    ("artist_variant_ranking", audits.run_artist_variant_ranking, audits.ARTIST_VARIANT_RANKING_SQL, False),
    ("log_duplicate_events", audits.run_log_duplicate_events, audits.LOG_DUPLICATE_EVENTS_SQL, False),
    ("late_log_rows", audits.run_late_log_rows, audits.LATE_LOG_ROWS_SQL, False),
    ("log_domain_checks", audits.run_log_domain_checks, audits.LOG_DOMAIN_CHECKS_SQL, False),
    ("plays_by_load_period", audits.run_plays_by_load_period, audits.PLAYS_BY_LOAD_PERIOD_SQL, False),
    ("match_tier_mix", audits.run_match_tier_mix, audits.MATCH_TIER_MIX_SQL, False),
    ("customer_list", rental.run_customer_list, rental.CUSTOMER_LIST_SQL, False),
    ("staff_list", rental.run_staff_list, rental.STAFF_LIST_SQL, False),
    ("actor_info", rental.run_actor_info, rental.ACTOR_INFO_SQL, False),
    ("film_list", rental.run_film_list, rental.FILM_LIST_SQL, False),
    ("film_list_capitalized", rental.run_film_list_capitalized, rental.FILM_LIST_CAPITALIZED_SQL, False),
    ("inventory_in_stock", rental.run_inventory_in_stock, rental.INVENTORY_IN_STOCK_SQL, False),
    ("film_in_stock", rental.run_film_in_stock, rental.FILM_IN_STOCK_SQL, False),
    ("film_not_in_stock", rental.run_film_not_in_stock, rental.FILM_NOT_IN_STOCK_SQL, False),
    ("inventory_holder", rental.run_inventory_holder, rental.INVENTORY_HOLDER_SQL, False),
    ("customer_balance", rental.run_customer_balance, rental.CUSTOMER_BALANCE_SQL, False),
    ("rewards_report", rental.run_rewards_report, rental.REWARDS_REPORT_SQL, False),
    ("sales_by_category", rental.run_sales_by_category, rental.SALES_BY_CATEGORY_SQL, True),
    ("sales_by_store", rental.run_sales_by_store, rental.SALES_BY_STORE_SQL, False),
    ("store_monthly_revenue", rental.run_store_monthly_revenue, rental.STORE_MONTHLY_REVENUE_SQL, False),
    ("film_utilization", rental.run_film_utilization, rental.FILM_UTILIZATION_SQL, False),
    ("overdue_rentals", rental.run_overdue_rentals, rental.OVERDUE_RENTALS_SQL, False),
    ("check_foreign_keys_rental", rental_checks.run_check_foreign_keys_rental, rental_checks.CHECK_FOREIGN_KEYS_RENTAL_SQL, False),
    ("check_unique_keys_rental", rental_checks.run_check_unique_keys_rental, rental_checks.CHECK_UNIQUE_KEYS_RENTAL_SQL, False),
    ("check_domains_film", rental_checks.run_check_domains_film, rental_checks.CHECK_DOMAINS_FILM_SQL, False),
]


@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_expected_sql(spark, table_set, name, run, sql, ordered):
    folder, con = table_set
    df = run(spark, folder)
    got = df.collect()
    want = con.execute(sql).fetchall()
    assert len(df.columns) == len(con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description)
    assert_same_rows(got, want, ordered=ordered, label=name)
