"""Each job with a SQL statement of its result matches DuckDB on the test tables.

``odd`` is a small copy of the tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from eventide.plans import baskets, coupons, enrichment, ingest, monitoring, songs, vip
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (vip.vip_clients, vip.VIP_CLIENTS_SQL),
    (vip.client_table, vip.CLIENT_TABLE_SQL),
    (vip.vip_status_changes, vip.VIP_STATUS_CHANGES_SQL),
    (vip.client_history, vip.CLIENT_HISTORY_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (enrichment.enrich_sales, enrichment.ENRICHED_SALES_SQL),
    (enrichment.rejected_sales, enrichment.REJECTED_SALES_SQL),
    (enrichment.sales_per_city, enrichment.SALES_PER_CITY_SQL),
    (enrichment.rejected_sales_per_store, enrichment.REJECTED_SALES_PER_STORE_SQL),
    (enrichment.lookup_key_conflicts, enrichment.LOOKUP_KEY_CONFLICTS_SQL),
    (enrichment.store_sales_changelog, enrichment.STORE_SALES_CHANGELOG_SQL),
    (coupons.discounted_purchases, coupons.DISCOUNTED_PURCHASES_SQL),
    (coupons.discounted_purchases_after_coupon, coupons.DISCOUNTED_PURCHASES_AFTER_COUPON_SQL),
    (coupons.purchases_without_coupon, coupons.PURCHASES_WITHOUT_COUPON_SQL),
    (coupons.coupon_redemptions_per_product, coupons.COUPON_REDEMPTIONS_PER_PRODUCT_SQL),
    (coupons.coupon_campaign_results, coupons.COUPON_CAMPAIGN_RESULTS_SQL),
    (coupons.purchase_charges, coupons.PURCHASE_CHARGES_SQL),
    (songs.daily_artist_chart, songs.DAILY_ARTIST_CHART_SQL),
    (monitoring.feed_offset_coverage, monitoring.FEED_OFFSET_COVERAGE_SQL),
    (monitoring.resent_records, monitoring.RESENT_RECORDS_SQL),
    (songs.artist_song_counts, songs.ARTIST_SONG_COUNTS_SQL),
    (songs.artist_count_changelog, songs.ARTIST_COUNT_CHANGELOG_SQL),
    (songs.encode_artist_count_changelog, songs.ENCODED_ARTIST_COUNT_CHANGELOG_SQL),
    (songs.songs_per_genre, songs.SONGS_PER_GENRE_SQL),
    (songs.plays_per_listener, songs.PLAYS_PER_LISTENER_SQL),
    (songs.artist_song_counts_as_of, songs.ARTIST_SONG_COUNTS_AS_OF_SQL),
    (ingest.invalid_feed_records, ingest.INVALID_FEED_RECORDS_SQL),
    (ingest.decode_count_frames, ingest.DECODED_COUNT_FRAMES_SQL),
    (ingest.restore_artist_counts, ingest.RESTORED_ARTIST_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
