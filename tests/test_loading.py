"""Loading raw JSON drops: conversion rules, rejection reasons and error budgets.

All log lines and song bodies below are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from playmart.plans import staging
from playmart.sources import json_drops as J

PATHS = [
    ("artist", "$['artist']"), ("auth", "$['auth']"), ("firstName", "$['firstName']"),
    ("gender", "$['gender']"), ("itemInSession", "$['itemInSession']"), ("lastName", "$['lastName']"),
    ("length", "$['length']"), ("level", "$['level']"), ("location", "$['location']"),
    ("method", "$['method']"), ("page", "$['page']"), ("registration", "$['registration']"),
    ("sessionId", "$['sessionId']"), ("song", "$['song']"), ("status", "$['status']"),
    ("ts", "$['ts']"), ("userAgent", "$['userAgent']"), ("userId", "$['userId']"),
]

GOOD = '{"page": "NextSong", "ts": 1541239200100, "userId": "39", "length": 200.12345, "level": "free"}'


def _lines(spark, texts):
    rows = [("log_data/2018/11/2018-11-03-events.json", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def _parse(spark, texts):
    parsed = J.parse_log_lines(_lines(spark, texts), PATHS)
    return {r["line_no"]: r for r in parsed.select("line_no", "reason", "column_name", *J.typed_columns(J.by_paths(J.STAGING_EVENTS, PATHS))).collect()}


def test_user_id_forms(spark):
    got = _parse(spark, [
        '{"userId": "39"}', '{"userId": 39}', '{"userId": ""}', '{"page": "Home"}', '{"userId": "abc"}',
    ])
    assert [got[i]["userId"] for i in (1, 2, 3, 4)] == [39, 39, None, None]
    assert all(got[i]["reason"] is None for i in (1, 2, 3, 4))
    assert (got[5]["reason"], got[5]["column_name"]) == ("bad_value", "userId")


def test_exact_decimals_and_e_notation(spark):
    got = _parse(spark, [
        '{"registration": 1.540919166796E12}',
        '{"length": 0.12345499999999999999}',
        '{"length": "12.5"}',
        '{"length": 123456789012345.0}',
    ])
    assert got[1]["registration"] == Decimal("1540919166796")
    assert got[2]["length"] == Decimal("0.12345")
    assert got[3]["length"] == Decimal("12.50000")
    assert (got[4]["reason"], got[4]["column_name"]) == ("too_long", "length")


def test_text_limits_and_reason_order(spark):
    got = _parse(spark, [
        '{"level": "premium"}',
        '{"gender": "Male", "sessionId": "x"}',
        '{"artist": {"nested": 1}}',
        '{"song": 12}',
    ])
    assert (got[1]["reason"], got[1]["column_name"]) == ("too_long", "level")
    # A bad value anywhere wins over an earlier over-long column.
    assert (got[2]["reason"], got[2]["column_name"]) == ("bad_value", "sessionId")
    assert (got[3]["reason"], got[3]["column_name"]) == ("bad_value", "artist")
    assert got[4]["song"] == "12" and got[4]["reason"] is None


def test_malformed_lines(spark):
    got = _parse(spark, [
        '{"page": "Home"', '{"a": 1}{"b": 2}', '[1, 2]', '"text"', '{"a": 1} trailing', GOOD,
    ])
    for i in range(1, 6):
        assert (got[i]["reason"], got[i]["column_name"]) == ("malformed", None)
    assert got[6]["reason"] is None


def test_blank_lines_and_unknown_keys(spark):
    got = _parse(spark, ["", "   ", '{"experiment": "x", "UserId": "5", "page": "Home"}'])
    assert set(got) == {3}
    assert got[3]["reason"] is None and got[3]["userId"] is None


def test_nested_json_path(spark):
    df = spark.createDataFrame([("f", 1, '{"a": {"b": [1, 2]}}')], "file_path string, line_no bigint, line string")
    parsed = J.parse_log_lines(df, [("status", "$['a']['b'][1]")])
    assert parsed.select("_f_status.value").first()[0] == 2


def test_error_budget_stops_before_writing(spark):
    lines = _lines(spark, [GOOD, '{"userId": "abc"}', "{broken"])
    with pytest.raises(staging.TooManyRejects):
        staging.stage_log(lines, PATHS, max_errors=1)
    ok = staging.stage_log(lines, PATHS, max_errors=2)
    assert ok.counts() == (1, 2)


def test_song_bodies(spark):
    bodies = spark.createDataFrame(
        [
            ("song_data/A/B/C/TR1.json", '{"song_id": "S1", "title": "T", "artist_id": "A1", "duration": 0.12345499999999999999, "year": "1983", "num_songs": 1}\n'),
            ("song_data/A/B/C/TR2.json", '{"song_id": "S2", "artist_latitude": 12345.0}\n'),
            ("song_data/A/B/C/TR3.json", '{"song_id": "S3", "title": "' + "x" * 501 + '"}'),
            ("song_data/A/B/C/TR4.json", "   \n"),
            ("song_data/A/B/C/TR5.json", '{"song_id": "S5", "extra": true}'),
        ],
        "file_path string, body string",
    )
    staged = staging.stage_songs(bodies, None)
    acc = {r["src_file"][-8:]: r for r in staged.accepted.collect()}
    assert set(acc) == {"TR1.json", "TR5.json"}
    assert acc["TR1.json"]["duration"] == Decimal("0.12345") and acc["TR1.json"]["year"] == 1983
    rej = {r["file_path"][-8:]: (r["reason"], r["column_name"]) for r in staged.rejected.collect()}
    assert rej == {"TR2.json": ("too_long", "artist_latitude"), "TR3.json": ("too_long", "title")}


def test_drop_tables_load_and_quarantine_cover_every_line(spark, mid_dir):
    from pyspark.sql import functions as F

    from playmart.sources.tables import read_table

    lines = read_table(spark, mid_dir, "log_drops")
    paths = J.log_paths_of(read_table(spark, mid_dir, "log_paths"))
    staged = staging.stage_log(lines, paths, None)
    acc, rej = staged.counts()
    blank = lines.where(J.is_blank(F.col("line"))).count()
    assert acc + rej + blank == lines.count()
    assert staged.accepted.select("event_id").distinct().count() == acc


def test_raw_files_at_any_depth(spark, tmp_path):
    """Made-up raw log and song files, nested several folders deep."""
    log_dir = tmp_path / "log_data" / "2018" / "11"
    log_dir.mkdir(parents=True)
    (log_dir / "2018-11-03-events.json").write_text(GOOD + "\n" + '{"page": "Home", "ts": 1}\n')
    song_dir = tmp_path / "song_data" / "A" / "B" / "C"
    song_dir.mkdir(parents=True)
    (song_dir / "TRX.json").write_text('{"song_id": "S1", "title": "T", "artist_id": "A", "duration": 1.5}\n')
    lines = J.read_log_files(spark, str(tmp_path / "log_data"))
    rows = sorted((r["line_no"], r["line"]) for r in lines.collect())
    assert rows[:2] == [(1, GOOD), (2, '{"page": "Home", "ts": 1}')]
    staged = staging.stage_log(lines, PATHS, None)
    assert staged.counts() == (2, 0)
    songs = staging.stage_songs(J.read_song_files(spark, str(tmp_path / "song_data")), None)
    assert songs.counts() == (1, 0)


def test_line_numbers_across_splits(spark, tmp_path):
    """A made-up log file read in several splits keeps exact line numbers."""
    path = tmp_path / "log_data" / "2018" / "11"
    path.mkdir(parents=True)
    texts = [f'{{"page": "Home", "ts": {i}, "userId": "{i % 7}"}}' for i in range(20000)]
    (path / "2018-11-04-events.json").write_text("\n".join(texts) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        from pyspark.sql import functions as F

        splits = spark.read.text(str(path)).select(F.input_file_block_start()).distinct().count()
        assert splits > 1
        lines = J.read_log_files(spark, str(tmp_path / "log_data"))
        rows = {r["line_no"]: r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == {i + 1: t for i, t in enumerate(texts)}


MADE_UP_PATHS = [("page", "$['page']"), ("userId", "$['userId']"), ("length", "$['length']")]


def test_only_whole_objects_are_records(spark):
    """Deliberately corrupted lines, made up for this test."""
    lines = ['{"page":"Home"}', ' {"page":"Home"} ', '{"page":"Home"}]', '{"page":"Home"}] garbage', '{"page":"Home"}],[1', '{"page":"Home"},1', '{"page":"Home"}{}', '[{"page":"Home"}]']
    raw = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_path string, line_no long, line string")
    good = J.parse_log_lines(raw, MADE_UP_PATHS).where("reason is null").select("line_no").collect()
    assert sorted(r[0] for r in good) == [0, 1]
    songs = spark.createDataFrame([(str(i), x) for i, x in enumerate(lines)], "file_path string, body string")
    assert J.parse_song_bodies(songs).where("reason is null").count() == 2


def test_numbers_keep_their_written_value(spark):
    """Numbers at the edge of rounding, made up for this test."""
    lines = ['{"length": 1.00000499999999999999E0}', '{"length": 1.00000499999999999999}', '{"length": "1.000005"}', '{"userId": "39\\n"}']
    raw = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_path string, line_no long, line string")
    rows = {r["line_no"]: r for r in J.parse_log_lines(raw, MADE_UP_PATHS).select("line_no", "reason", "_f_length.value").collect()}
    assert [str(rows[i]["value"]) for i in range(3)] == ["1.00000", "1.00000", "1.00001"]
    assert rows[3]["reason"] == J.BAD_VALUE


def test_previews_and_types_follow_the_source_text(spark):
    """Number spellings made up for this test."""
    from playmart.plans import drop_reports

    raw = spark.createDataFrame([("f", 1, '{"ts": 1.50, "userId": 1E2, "song": 12345678901234567890}')], "file_path string, line_no long, line string")
    assert tuple(drop_reports.preview_log_dataset(raw).collect()[0])[2:] == (None, "1E2", "12345678901234567890", "1.50")
    paths = spark.createDataFrame([("ts", "$['ts']")], "column_name string, json_path string")
    types = {r["key"]: r["types"] for r in drop_reports.infer_json_schema(raw, paths).collect()}
    assert types == {"ts": ["number"], "userId": ["number"], "song": ["integer"]}
