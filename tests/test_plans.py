"""Physical plan shape: work stays in the JVM, filters reach scans, no single-task stages."""

from __future__ import annotations

from playmart.operators import star
from playmart.plans import jobs, reports
from playmart.sources.tables import read_table, staged_catalog, staged_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_is_jvm_side_and_pushed_down(spark, small_dir):
    rows = star.songplay_rows(staged_log(spark, small_dir), staged_catalog(spark, small_dir))
    plan = _plan(rows)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "EqualTo(page,NextSong)" in plan


def test_per_user_reports_do_not_collect_a_user_into_one_partition(spark, small_dir):
    log = read_table(spark, small_dir, "listen_log")
    for df in (
        reports.sessionize_by_gap(log),
        reports.user_level_history(log),
        reports.level_change_events(log),
        reports.session_summary(log),
        reports.skipped_plays(log),
        reports.thumbs_per_song(log),
    ):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_weekend_top_prunes_columns_and_filters_weekdays(spark, small_dir):
    wh = jobs.built_star(spark, small_dir, "plan_check")
    from playmart.plans import analytics

    plan = _plan(analytics.top_titles(wh.read("songplays"), wh.read("songs"), wh.read("time")))
    assert "In(weekday, [Saturday,Sunday])" in plan
    assert "ReadSchema: struct<start_time:timestamp_ntz,song_id:string>" in plan
    assert "TakeOrderedAndProject" in plan
