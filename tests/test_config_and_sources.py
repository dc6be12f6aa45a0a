"""Session settings, Kafka record mapping and the command line.

Broker names and payloads below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from conftest import data_dir
from postlens import config
from postlens.sources.messages import from_kafka_records, kafka_stream_options, spread_for_parsing
from postlens.sources.settings import collect_topic_rules, load_sink_registry, load_topic_rules


def test_work_dir_follows_checkpoint_dir(spark):
    ckpt = spark.conf.get("spark.checkpoint.dir")
    assert config.checkpoint_dir(spark) == ckpt.rstrip("/")
    assert config.work_dir(spark).startswith(ckpt.rstrip("/"))
    one, two = config.new_run_dir(spark, "job"), config.new_run_dir(spark, "job")
    assert one != two


def test_kafka_records_map_to_log_columns(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        records = spark.createDataFrame(
            [(None, b'{"id": 1}', "posts", 3, 42, datetime(2026, 5, 4, 0, 0, 0, tzinfo=timezone.utc), 0)],
            "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
        )
        row = from_kafka_records(records).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # The broker time is an instant; the log keeps its UTC wall-clock time.
    assert (row["kafka_partition"], row["kafka_offset"], row["value"]) == (3, 42, '{"id": 1}')
    assert row["kafka_ts"] == datetime(2026, 5, 4, 0, 0, 0)


def test_kafka_options():
    opts = kafka_stream_options("broker.example.invalid:9092", "posts", 1000)
    assert opts["subscribe"] == "posts" and opts["maxOffsetsPerTrigger"] == "1000"


def test_spread_keeps_rows(spark):
    df = spark.range(100).coalesce(1).selectExpr("0 as kafka_partition", "id as kafka_offset")
    assert spread_for_parsing(df, None) is df
    spread = spread_for_parsing(df, 8)
    assert spread.rdd.getNumPartitions() == 8
    assert sorted(r[1] for r in spread.collect()) == list(range(100))


def test_settings_loaders(spark):
    folder = data_dir("sf0.001")
    rules = collect_topic_rules(load_topic_rules(spark, folder))
    assert [r.rule_order for r in rules] == sorted(r.rule_order for r in rules)
    assert all(len(r.topic_words) == len(r.topics) for r in rules)
    registry = {r["name"]: r["supported"] for r in load_sink_registry(spark, folder).collect()}
    assert any(registry.values()) and not all(registry.values())


def test_command_line_runs_a_job(spark):
    from postlens.__main__ import main

    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="postlens-cli-")
    try:
        assert main(["run", "track_phrases", "--tables", folder, "--out", out]) == 0
    finally:
        spark.conf.unset(config.WORK_DIR_CONF)
    assert spark.read.parquet(os.path.join(out, "track_phrases")).count() > 0


def test_pointer_files_with_and_without_a_jvm(spark, monkeypatch):
    from postlens.sinks import files

    for with_jvm in (True, False):
        if not with_jvm:
            monkeypatch.setattr(files, "_jvm", lambda s: (None, None))
        folder = tempfile.mkdtemp(prefix="postlens-files-")
        path = f"{folder}/_CURRENT"
        assert not files.exists(spark, path) and files.read_text(spark, path) is None
        files.replace_text(spark, path, "snapshot-a\n")
        files.replace_text(spark, path, "snapshot-b\n")
        assert files.exists(spark, path)
        assert files.read_text(spark, path).strip() == "snapshot-b"
