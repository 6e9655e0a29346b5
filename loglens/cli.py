"""Command-line runner: every job is runnable on its own with its locations as arguments.

    python -m loglens list
    python -m loglens run usage_totals_report --data /data/logs --output /reports/usage
    python -m loglens run running_word_count --data /data/in --checkpoint /ck/words --output /out/words
    python -m loglens run order_product_join --folder /data/db

``--data`` is the folder holding the ``<table>.parquet`` inputs. Options a job accepts
(``output``, ``checkpoint``, ``store``, ``brokers``, ``topic``...) are passed through by
name. Without ``--output`` the result's first rows are printed; jobs with a write step
write when given ``--output``.

Stream jobs read the stored tables unless ``--source`` names another stream, and stop at its present end
unless ``--every`` makes them run until they are stopped:

    python -m loglens run running_word_count --source text --path /data/incoming --every "3 seconds"
    python -m loglens run camera_minute_store --source kafka --brokers host:9092 --topic cameras --every "5 seconds"
"""

from __future__ import annotations

import argparse
import inspect
import sys

from loglens.plans import cells, changelog, friends, logins, orders, stations, students, traffic, training, usage, web, words
from loglens.session import build_session
from loglens.streaming import logins as login_streams
from loglens.streaming import traffic as traffic_streams
from loglens.sources import files
from loglens.streaming import words as word_streams
from loglens.streaming.sources import open_stream

JOBS = {
    fn.__name__: fn
    for fn in [
        usage.parse_usage_lines, usage.usage_line_quarantine, usage.usage_totals_report, usage.usage_totals_from_files, usage.usage_bucket_report,
        usage.usage_sorted_by_total, usage.usage_province_tags, usage.usage_province_totals,
        usage.max_line_total_per_phone, usage.usage_distinct_phones_approx, usage.usage_total_quantiles_approx,
        words.explode_words, words.word_count, words.words_by_frequency, words.approx_top_words,
        web.url_hosts, web.url_hits, web.top_urls_per_host, web.url_hits_by_host_folders, web.visitor_url_trail,
        web.distinct_hosts, web.host_distinct_visitors_approx, web.ip_numbers, web.ip_province_lookup,
        web.top_provinces, web.province_request_stats, web.host_hits_by_province, web.unlocated_requests,
        stations.station_dwell_totals, stations.station_dwell_seconds, stations.top_station_per_phone, stations.top_station_seconds_per_phone,
        stations.locate_dwell, stations.top_located_station_per_phone, stations.subscriber_profile,
        cells.current_cells, cells.scan_cells, cells.select_rows_any, cells.select_rows_where,
        cells.select_qualifiers, cells.select_row_keys,
        changelog.latest_values, changelog.appended_values, changelog.counter_values, changelog.field_maps,
        changelog.ordered_lists, changelog.sorted_lists, changelog.member_sets, changelog.sample_member,
        friends.parse_friend_edges, friends.invert_friends, friends.distinct_friend_edges, friends.pagerank,
        training.feature_dictionary, training.encode_samples, training.train_logistic,
        training.train_logistic_sampled, training.feature_weights,
        logins.drop_blocked_logins, logins.blocked_login_counts, logins.lowercase_login_lines,
        logins.parse_ratings, logins.register_text_functions,
        traffic.decode_camera_events, traffic.camera_event_publish,
        word_streams.running_word_count, word_streams.batch_word_count, word_streams.sliding_word_count, word_streams.micro_batch_word_count,
        login_streams.blocklist_login_stream, traffic_streams.camera_speed_windows,
        traffic_streams.camera_arrival_windows, traffic_streams.camera_minute_store,
        orders.order_product_join, orders.category_sales, students.students_sql_json,
        usage.usage_site_totals, web.visitor_sessions, logins.movie_ratings, friends.common_friends, friends.friend_suggestions, logins.movie_recommendations, stations.station_traffic, cells.store_as_table,
        changelog.list_slices, changelog.chosen_hash_fields, training.score_samples, training.click_model_evaluation,
        traffic.camera_record_events, traffic.road_traffic_by_hour, traffic.camera_travel_times,
        traffic_streams.camera_speed_windows_watermarked, traffic_streams.camera_event_archive,
        files.file_inventory, files.folder_sizes,
    ]
}

OPTIONS = ["output", "checkpoint", "store", "brokers", "topic", "folder", "root", "rejected", "lateness", "watermark", "state_store", "seed", "k", "n",
           "iterations"]
# Where a stream comes from.
SOURCE_OPTIONS = ["path", "host", "port", "brokers", "topic"]


def main(argv: list[str] | None = None) -> int:
    """Parses the command line and runs one job (or lists them)."""
    parser = argparse.ArgumentParser(prog="loglens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", help="folder holding the <table>.parquet inputs")
    run.add_argument("--master", default=None)
    run.add_argument("--show", type=int, default=20)
    for opt in OPTIONS:
        run.add_argument(f"--{opt}")
    run.add_argument("--source", choices=["text", "kafka", "socket"])
    for opt in [o for o in SOURCE_OPTIONS if o not in OPTIONS]:
        run.add_argument(f"--{opt}")
    run.add_argument("--every")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    fn = JOBS[args.job]
    params = inspect.signature(fn).parameters
    given = [o for o in dict.fromkeys(OPTIONS + SOURCE_OPTIONS) if getattr(args, o) is not None]
    of_source = {o: getattr(args, o) for o in given if args.source and o in SOURCE_OPTIONS}
    unknown = [f"--{o}" for o in given if o not in params and o != "output" and o not in of_source]
    unknown += ["--source"] * bool(args.source and "received" not in params) + ["--every"] * bool(args.every and "trigger" not in params)
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(unknown)}")
    spark = build_session(f"loglens-{args.job}", args.master)
    positional = [spark]
    if "base" in params:
        positional.append(args.data)
    kwargs = {}
    for opt in OPTIONS:
        value = getattr(args, opt)
        if value is not None and opt in params:
            annotation = str(params[opt].annotation)
            kwargs[opt] = int(value) if annotation in ("int", "<class 'int'>") else value
    if args.source:
        kwargs["received"] = open_stream(spark, args.source, **of_source)
    if args.every:
        kwargs["trigger"] = {"processingTime": args.every}
    result = fn(*positional, **kwargs)
    if args.output and "output" not in params:
        result.write.parquet(args.output)
    elif not args.output:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
