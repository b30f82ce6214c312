"""Songs per artist: the count table, its per-record changelog, and views of both.

A song record is one distinct ``(partition, offset)``: a repeated delivery
counts once, while a song re-sent at a new offset, or played again, counts
again.  The record key (the listener) is ignored by the artist count; the
artist is taken exactly as stored, so case, blanks and accents distinguish
artists.  Records with a null artist, tombstones included, are not counted.

Arrival order is ``record_time``, then ``partition``, then ``offset``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import long_to_bytes, utf8_bytes
from eventide.operators import count_as_of, count_by_key, has_value, map_records, running_count, top_places
from eventide.schemas import SONG, struct_of
from eventide.session import run_folder
from eventide.sources import distinct_records, read_feed, read_topic, write_topic

ARRIVAL = ["record_time", "partition", "offset"]
CHANGELOG_COLUMNS = ["partition", "offset", "artist", "count"]

# Broker time at which ``artist_song_counts_as_of`` reads the table by default:
# the start of 2026-03-05 UTC, mid-way through the replayed week.
DEFAULT_AS_OF = datetime(2026, 3, 5, tzinfo=timezone.utc)


def song_records(songs: DataFrame, *columns: str) -> DataFrame:
    """Distinct song records with the given columns (plus their record id)."""
    keep = list(dict.fromkeys([*columns, "partition", "offset"]))
    return distinct_records(songs.select(*keep))


def artist_counts(songs: DataFrame) -> DataFrame:
    """``(artist, count)``: a song becomes ``(artist, 1)`` and is counted per artist."""
    records = song_records(songs.where(F.col("artist").isNotNull()), "artist")
    return count_by_key(map_records(records, F.col("artist")), "key", alias="artist")


def artist_changelog(songs: DataFrame, distinct: bool = True) -> DataFrame:
    """One ``(partition, offset, artist, count)`` row per song record, in arrival order.

    ``count`` is the artist's running count after that record, so an artist's
    rows run 1..n and the last equals its count in the table.  Updates are
    never merged.
    """
    named = songs.where(F.col("artist").isNotNull()).select("artist", *ARRIVAL)
    return running_count(named, "artist", ARRIVAL, "record_time", distinct=distinct).select(*CHANGELOG_COLUMNS)


def artist_song_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Songs per artist over the whole song topic, written as the count table."""
    out = out or run_folder(spark, "artist-song-counts")
    write_topic(artist_counts(read_feed(spark, data_dir, "song_feed")), out)
    return read_topic(spark, out, struct_of(["artist", "count"]))


def artist_count_changelog(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The count table's change after every song record, written to the count topic folder."""
    out = out or run_folder(spark, "artist-count-changelog")
    write_topic(artist_changelog(read_feed(spark, data_dir, "song_feed")), out)
    return read_topic(spark, out, struct_of(CHANGELOG_COLUMNS))


def encode_artist_count_changelog(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The changelog as count-topic records: UTF-8 artist key, 8-byte big-endian count."""
    log = artist_changelog(read_feed(spark, data_dir, "song_feed"))
    encoded = log.select(
        utf8_bytes("artist").alias("key"), long_to_bytes("count").alias("value"), "partition", "offset"
    )
    out = out or run_folder(spark, "artist-count-topic")
    write_topic(encoded, out)
    return read_topic(spark, out, struct_of(["key", "value", "partition", "offset"], binary_key=True))


def songs_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song records per genre exactly as stored; null genres are not counted."""
    songs = read_feed(spark, data_dir, "song_feed").where(F.col("genre").isNotNull())
    return count_by_key(song_records(songs, "genre"), "genre")


def plays_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-tombstone song records per record key (listener); null keys are not counted."""
    songs = read_feed(spark, data_dir, "song_feed").where(F.col("key").isNotNull() & has_value(SONG.fieldNames()))
    return count_by_key(song_records(songs, "key"), "key")


def artist_song_counts_as_of(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The artist count table as it stood at broker time ``as_of``."""
    songs = read_feed(spark, data_dir, "song_feed").where(
        (F.col("record_time") <= F.lit(as_of)) & F.col("artist").isNotNull())
    return count_as_of(song_records(songs, "artist", "record_time"), "artist", "record_time", as_of)


def daily_artist_chart(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """The artists with the most songs of each UTC day of broker time; ties share a place and all stay."""
    songs = read_feed(spark, data_dir, "song_feed").where(F.col("artist").isNotNull())
    # Whole days since the epoch, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("record_time") / F.lit(86_400_000_000)).cast("int")).alias("day")
    counts = song_records(songs, "artist", "record_time").groupBy(day, "artist").agg(F.count(F.lit(1)).alias("songs"))
    return top_places(counts, "day", "songs", places).select("day", "place", "artist", "songs")


# What the song jobs return, in DuckDB SQL over the topic dumps (used by tests).
ARTIST_SONG_COUNTS_SQL = """
SELECT artist, count(*)::BIGINT AS count
FROM (SELECT DISTINCT artist, "partition", "offset" FROM song_feed WHERE artist IS NOT NULL)
GROUP BY artist
"""

ARTIST_COUNT_CHANGELOG_SQL = """
SELECT "partition", "offset", artist,
       (row_number() OVER (PARTITION BY artist ORDER BY record_time, "partition", "offset"))::BIGINT AS count
FROM (SELECT DISTINCT artist, "partition", "offset", record_time FROM song_feed WHERE artist IS NOT NULL)
"""

ENCODED_ARTIST_COUNT_CHANGELOG_SQL = f"""
SELECT encode(artist) AS key, from_hex(lpad(to_hex(count), 16, '0')) AS value, "partition", "offset"
FROM ({ARTIST_COUNT_CHANGELOG_SQL})
"""

SONGS_PER_GENRE_SQL = """
SELECT genre, count(*)::BIGINT AS count
FROM (SELECT DISTINCT genre, "partition", "offset" FROM song_feed WHERE genre IS NOT NULL)
GROUP BY genre
"""

PLAYS_PER_LISTENER_SQL = """
SELECT key, count(*)::BIGINT AS count
FROM (SELECT DISTINCT key, "partition", "offset" FROM song_feed
      WHERE key IS NOT NULL
        AND (title IS NOT NULL OR duration IS NOT NULL OR artist IS NOT NULL
             OR album IS NOT NULL OR genre IS NOT NULL))
GROUP BY key
"""

ARTIST_SONG_COUNTS_AS_OF_SQL = """
SELECT artist, count(*)::BIGINT AS count
FROM (SELECT DISTINCT artist, "partition", "offset" FROM song_feed
      WHERE artist IS NOT NULL AND record_time <= TIMESTAMPTZ '2026-03-05 00:00:00+00')
GROUP BY artist
"""

DAILY_ARTIST_CHART_SQL = """
SELECT day, place, artist, songs
FROM (SELECT day, artist, songs, rank() OVER (PARTITION BY day ORDER BY songs DESC) AS place
      FROM (SELECT CAST(record_time AT TIME ZONE 'UTC' AS DATE) AS day, artist, count(*)::BIGINT AS songs
            FROM (SELECT DISTINCT artist, "partition", "offset", record_time FROM song_feed WHERE artist IS NOT NULL)
            GROUP BY ALL))
WHERE place <= 10
"""
