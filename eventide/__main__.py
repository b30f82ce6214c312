"""Run one of the shop's jobs from the command line.

    python -m eventide <job> <data_dir> [--show N]

The job reads the tables of ``data_dir`` and writes its outputs under the
session's ``spark.checkpoint.dir`` (pass it with ``--conf`` to
``spark-submit``, or ``--checkpoint-dir`` here).  ``python -m eventide list``
prints the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from eventide.plans import coupons, enrichment, ingest, monitoring, songs, vip

JOBS = {
    "vip_clients": vip.vip_clients,
    "client_table": vip.client_table,
    "vip_status_changes": vip.vip_status_changes,
    "enrich_sales": enrichment.enrich_sales,
    "rejected_sales": enrichment.rejected_sales,
    "sales_per_city": enrichment.sales_per_city,
    "rejected_sales_per_store": enrichment.rejected_sales_per_store,
    "lookup_key_conflicts": enrichment.lookup_key_conflicts,
    "store_sales_changelog": enrichment.store_sales_changelog,
    "discounted_purchases": coupons.discounted_purchases,
    "discounted_purchases_after_coupon": coupons.discounted_purchases_after_coupon,
    "purchases_without_coupon": coupons.purchases_without_coupon,
    "coupon_redemptions_per_product": coupons.coupon_redemptions_per_product,
    "coupon_campaign_results": coupons.coupon_campaign_results,
    "purchase_charges": coupons.purchase_charges,
    "daily_artist_chart": songs.daily_artist_chart,
    "lateness_by_topic": monitoring.lateness_by_topic,
    "feed_offset_coverage": monitoring.feed_offset_coverage,
    "resent_records": monitoring.resent_records,
    "artist_count_audit": monitoring.artist_count_audit,
    "restore_topics": ingest.restore_topics,
    "artist_song_counts": songs.artist_song_counts,
    "artist_count_changelog": songs.artist_count_changelog,
    "encode_artist_count_changelog": songs.encode_artist_count_changelog,
    "songs_per_genre": songs.songs_per_genre,
    "plays_per_listener": songs.plays_per_listener,
    "artist_song_counts_as_of": songs.artist_song_counts_as_of,
    "invalid_feed_records": ingest.invalid_feed_records,
    "bad_frames": ingest.bad_frames,
    "quarantine_counts": ingest.quarantine_counts,
    "route_frames_by_schema": ingest.route_frames_by_schema,
    "decode_client_frames": ingest.decode_client_frames,
    "decode_sale_frames": ingest.decode_sale_frames,
    "decode_enriched_sale_frames": ingest.decode_enriched_sale_frames,
    "decode_coupon_frames": ingest.decode_coupon_frames,
    "decode_purchase_frames": ingest.decode_purchase_frames,
    "decode_song_frames": ingest.decode_song_frames,
    "decode_count_frames": ingest.decode_count_frames,
    "restore_artist_counts": ingest.restore_artist_counts,
    "decode_vip_clients": ingest.decode_vip_clients,
    "decode_enrich_sales": ingest.decode_enrich_sales,
    "decode_discounted_purchases": ingest.decode_discounted_purchases,
    "decode_artist_song_counts": ingest.decode_artist_song_counts,
    "encode_vip_clients": ingest.encode_vip_clients,
    "encode_enriched_sales": ingest.encode_enriched_sales,
    "encode_discounted_purchases": ingest.encode_discounted_purchases,
    "vip_clients_topic": ingest.vip_clients_topic,
    "enrich_sales_topic": ingest.enrich_sales_topic,
    "discounted_purchases_topic": ingest.discounted_purchases_topic,
    "artist_counts_topic": ingest.artist_counts_topic,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventide", description="Run one of the shop's jobs.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--checkpoint-dir", help="shared folder for outputs, if the session has none")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job from 'list' and a data folder")
    builder = SparkSession.builder.appName(f"eventide-{args.job}").config("spark.ui.enabled", "false")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
