"""Queries over a folder of landed tables, one function per query.

Each function takes a Spark session and the folder holding the tables
(``telemetry_feed``, ``vehicle_catalog`` and ``dispatch_notes`` as Parquet)
and returns the result as a DataFrame without running it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wayline.plans import (
    activity,
    approx,
    catalog,
    coverage,
    flags,
    identity,
    learn,
    nightly,
    quality,
    reports,
    states,
    telemetry,
    tiles,
    timeline,
    words,
)
from wayline.session import checkpoint_root
from wayline.sources.tables import read_catalog, read_feed, read_notes


def vehicle_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship activity table, one row per activity_key."""
    return activity.vehicle_activity(read_feed(spark, folder), read_catalog(spark, folder))


def activity_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day and type: distinct plates, records and active slots."""
    return activity.activity_by_day_type(read_feed(spark, folder), read_catalog(spark, folder))


def activity_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day, hour of day and type: distinct plates and records."""
    return activity.activity_by_hour(read_feed(spark, folder), read_catalog(spark, folder))


def fleet_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day: records, vehicles, and the part the catalog cannot type."""
    return activity.fleet_daily_summary(read_feed(spark, folder), read_catalog(spark, folder))


def busiest_slots_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day, the ``n`` slots with the most distinct vehicles."""
    return activity.busiest_slots_top10(read_feed(spark, folder))


def activity_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per type and calendar day: distinct plates and change against the day before."""
    return activity.activity_day_over_day(read_feed(spark, folder), read_catalog(spark, folder))


def rolling_hour_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Per active (day, slot, type): plates in the slot and in the trailing hour."""
    return activity.rolling_hour_vehicles(read_feed(spark, folder), read_catalog(spark, folder))


def unlisted_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting vehicles without an accepted catalog line, with their volume."""
    return activity.unlisted_vehicles(read_feed(spark, folder), read_catalog(spark, folder))


def vehicle_report_share_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day, the ``n`` vehicles sending most reports and their share."""
    return activity.vehicle_report_share_top5(read_feed(spark, folder))


def activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per (day, type), per day and over the whole feed, in one result."""
    return activity.activity_rollup(read_feed(spark, folder), read_catalog(spark, folder))


def vehicle_day_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and report day: records, active slots, first and last slot."""
    return activity.vehicle_day_presence(read_feed(spark, folder))


def vehicle_type_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per current catalog type: listed keys, those reporting, and their records."""
    return activity.vehicle_type_census(read_feed(spark, folder), read_catalog(spark, folder))


def plate_multi_color(spark: SparkSession, folder: str) -> DataFrame:
    """Plates reported under two or more colour texts."""
    return activity.plate_multi_color(read_feed(spark, folder))


def telemetry_load(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records with the five fields the jobs read, as exact text."""
    return telemetry.telemetry_load(read_feed(spark, folder))


def telemetry_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines with fewer than 18 fields, with their field count."""
    return telemetry.telemetry_rejects(read_feed(spark, folder))


def record_time_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted record: ts_raw, day, minute_of_day and slot (null for a bad time)."""
    return telemetry.record_time_slots(read_feed(spark, folder))


def flag_words_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted record, its status and alarm words typed; invalid words fail."""
    return telemetry.flag_words_typed(read_feed(spark, folder))


def status_set_bits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per accepted record and set bit of its status word."""
    return telemetry.status_set_bits(read_feed(spark, folder))


def flag_word_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records with an invalid status or alarm word; never fails."""
    return telemetry.flag_word_quarantine(read_feed(spark, folder))


def bad_time_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records whose report time cannot be read."""
    return telemetry.bad_time_records(read_feed(spark, folder))


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted catalog lines split into plate, colour and type, with vehicle_key."""
    return catalog.catalog_load(read_catalog(spark, folder))


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines without exactly three fields, with their field count."""
    return catalog.catalog_rejects(read_catalog(spark, folder))


def catalog_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vehicle_key: the accepted line with the largest line_no."""
    return catalog.catalog_current(read_catalog(spark, folder))


def catalog_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose accepted lines carry two or more distinct type texts."""
    return catalog.catalog_type_conflicts(read_catalog(spark, folder))


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's succession of types in line order, with the lines each version held."""
    return catalog.catalog_history(read_catalog(spark, folder))


def status_bit_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per status bit set at least once: accepted records with it set."""
    return flags.status_bit_histogram(read_feed(spark, folder))


def alarm_bit_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per alarm bit set at least once: accepted records with it set."""
    return flags.alarm_bit_histogram(read_feed(spark, folder))


def status_histogram_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Status bit histogram skipping records with an invalid status word."""
    return flags.status_histogram_lenient(read_feed(spark, folder))


def status_bits_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Status bit histogram per current catalog type, with each bit's share."""
    return flags.status_bits_by_type(read_feed(spark, folder), read_catalog(spark, folder))


def status_bits_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Status bit histogram per report day (records with a readable time)."""
    return flags.status_bits_by_day(read_feed(spark, folder))


def alarm_bits_by_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and alarm bit raised at least once: records raising it."""
    return flags.alarm_bits_by_vehicle(read_feed(spark, folder))


def alarm_bit_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Records per pair of alarm bits set together."""
    return flags.alarm_bit_pairs(read_feed(spark, folder))


def frequent_status_bitsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every set of status bits present together in at least ``min_support`` of records."""
    return flags.frequent_status_bitsets(read_feed(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word over all note bodies, repeated rows included."""
    return words.word_count(read_notes(spark, folder))


def word_count_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word per channel; a null channel is its own group."""
    return words.word_count_by_channel(read_notes(spark, folder))


def top_words_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day of sending, the ``n`` most frequent words."""
    return words.top_words_per_day(read_notes(spark, folder))


def word_note_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: distinct messages containing it and its occurrences in them."""
    return words.word_note_frequency(read_notes(spark, folder))


def notes_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per note_id with its columns and number of deliveries."""
    return words.notes_dedup(read_notes(spark, folder))


def note_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence: note_id, 1-based token_pos, token."""
    return words.note_tokens(read_notes(spark, folder))


def note_plate_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per message and reporting plate named as a word of its body: occurrences."""
    return words.note_plate_mentions(read_notes(spark, folder), read_feed(spark, folder))


def notes_vs_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per plate and date: distinct messages about it and telemetry records it sent."""
    return words.notes_vs_activity(read_notes(spark, folder), read_feed(spark, folder))


def telemetry_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct accepted line text, at its first arrival, with its copies."""
    return quality.telemetry_dedup(read_feed(spark, folder))


def report_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day and landing date: records and plates landed so far, and their share."""
    return quality.report_day_completeness(read_feed(spark, folder))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted reports landed after their report day, with how late they were."""
    return quality.late_reports(read_feed(spark, folder))


def feed_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, accepted, rejected, blank, unreadable times, resent copies."""
    return quality.feed_file_quality(read_feed(spark, folder))


def telemetry_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted record with its current catalog type (null when unlisted)."""
    return quality.telemetry_enriched(read_feed(spark, folder), read_catalog(spark, folder))


def vehicle_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: first and last report time, days seen and records."""
    return quality.vehicle_first_last_seen(read_feed(spark, folder))


def vehicle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of a vehicle's reports with no gap longer than ``max_gap`` seconds."""
    return timeline.vehicle_sessions(read_feed(spark, folder))


def alarm_onsets(spark: SparkSession, folder: str) -> DataFrame:
    """Records where a vehicle's alarm bit switches on, one row per bit."""
    return timeline.alarm_onsets(read_feed(spark, folder))


def alarm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of a vehicle's consecutive records with the same alarm bit set."""
    return timeline.alarm_episodes(read_feed(spark, folder))


def alarm_episode_lengths_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Lengths of alarm episodes per vehicle type and bit, to tell glitches from standing alarms."""
    return timeline.alarm_episode_lengths_by_type(read_feed(spark, folder), read_catalog(spark, folder))


def report_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: number, minimum, median and maximum of its reporting gaps."""
    return timeline.report_gap_stats(read_feed(spark, folder))


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of reporting gaps per vehicle type."""
    return timeline.approx_gap_quantiles(read_feed(spark, folder), read_catalog(spark, folder))


def activity_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle activity report as rows of (pos, line) in file order."""
    return reports.activity_report_lines(read_feed(spark, folder), read_catalog(spark, folder))


def status_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The status bit histogram report as rows of (pos, line) in file order."""
    return reports.status_report_lines(read_feed(spark, folder))


def word_count_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The word count report as rows of (pos, line) in file order."""
    return reports.word_count_report_lines(read_notes(spark, folder))


def approx_vehicles_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship groups with exact record counts and estimated distinct plates."""
    return approx.approx_vehicles_per_slot(read_feed(spark, folder), read_catalog(spark, folder))


def approx_daily_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct plates and exact records per report day and type."""
    return approx.approx_daily_vehicles(read_feed(spark, folder), read_catalog(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """About the ``k`` most frequent note words, counts within ``eps`` * total words."""
    return approx.approx_top_words(read_notes(spark, folder))


def vehicle_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted vehicle type for every reporting vehicle, with label and test flag."""
    return learn.vehicle_type_classifier(read_feed(spark, folder), read_catalog(spark, folder))


def slot_activity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and actual distinct vehicles per slot and type for ``day``."""
    return learn.slot_activity_forecast(read_feed(spark, folder), read_catalog(spark, folder))


def vehicle_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """K-means clusters of vehicles' 24-hour activity profiles."""
    return learn.vehicle_profile_clusters(read_feed(spark, folder))


def alarm_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm bit histogram report as rows of (pos, line) in file order."""
    return reports.alarm_report_lines(read_feed(spark, folder))


def status_bits_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Status bit histogram per hour of day over all days (readable times only)."""
    return flags.status_bits_by_hour(read_feed(spark, folder))


def silent_listed_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Current catalog vehicles with no accepted record in the feed."""
    return activity.silent_listed_vehicles(read_feed(spark, folder), read_catalog(spark, folder))


def approx_vehicles_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct plates per type over all report days, from the daily sketches."""
    return approx.approx_vehicles_per_type(read_feed(spark, folder), read_catalog(spark, folder))


def activity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing region, report day and type: distinct plates and records."""
    return activity.activity_by_region(read_feed(spark, folder), read_catalog(spark, folder))


def gateway_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day and gateway: files, lines, rejects, unreadable times, late records."""
    return quality.gateway_health(read_feed(spark, folder))


def vehicle_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle keys that are probably one vehicle, linked by the terminals they share."""
    return identity.vehicle_identity_groups(read_feed(spark, folder))


def alarm_first_contact(spark: SparkSession, folder: str) -> DataFrame:
    """For each alarm onset, the first message about that vehicle afterwards and how long it took."""
    return timeline.alarm_first_contact(read_feed(spark, folder), read_notes(spark, folder))


def online_vehicles_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day, the most vehicles online at the same moment, when, and all online seconds."""
    return timeline.online_vehicles_peak(read_feed(spark, folder))


def nightly_feed_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Records, quarantine and reports per landing date, written below ``out`` (or a new scratch folder), and their accounts."""
    out = out or f"{checkpoint_root(spark).rstrip('/')}/nights-{uuid.uuid4().hex}"
    return nightly.run_nights(read_feed(spark, folder), read_catalog(spark, folder), out)


def status_bit_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds per vehicle, date and status bit during which the bit was on."""
    return states.status_bit_durations(read_feed(spark, folder))


def alarm_precursors(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of alarm bits of which one switches on soon after the other, against the usual rate."""
    return states.alarm_precursors(read_feed(spark, folder))


def missing_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of dates on which a gateway's file for a region did not land."""
    return coverage.missing_feed_files(read_feed(spark, folder))


def vehicle_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per first date of vehicles and days since, how many of them still report."""
    return coverage.vehicle_retention(read_feed(spark, folder))


def fleet_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct vehicles per map tile at each zoom level."""
    return tiles.fleet_map_tiles(read_feed(spark, folder))


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that clearly more messages use on a date than before."""
    return words.trending_words(read_notes(spark, folder))
