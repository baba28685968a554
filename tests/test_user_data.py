"""A user's records against filters over the whole tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from playmart.plans import jobs, user_data
from playmart.plans.warehouse import Warehouse
from playmart.runtime import new_run_dir
from playmart.sources.tables import read_table


def test_all_rows_of_the_user_and_no_others(spark, small_dir):
    got = jobs.export_user_data(spark, small_dir)
    log = read_table(spark, small_dir, "listen_log").where("userId = '26'")
    same = {"sessionId": "session_id", "page": "page", "length": "length", "userAgent": "user_agent", "firstName": "first_name", "registration": "registration"}
    from_log = got.where("table_name = 'listen_log'")
    assert Counter(map(tuple, from_log.select(*same.values()).collect())) == Counter(map(tuple, log.select(*same).collect()))
    millis = from_log.select(F.expr("timestampdiff(MILLISECOND, timestamp_ntz'1970-01-01 00:00:00', at)")).collect()
    assert Counter(r[0] for r in millis) == Counter(r[0] for r in log.select("ts").collect())
    facts = jobs.fact_songplays(spark, small_dir).where("user_id = 26").select("start_time", "song_id", "session_id", "location")
    from_facts = got.where("table_name = 'songplays'")
    assert Counter(map(tuple, from_facts.select("at", "song_id", "session_id", "location").collect())) == Counter(map(tuple, facts.collect()))
    users = jobs.dim_users(spark, small_dir).where("user_id = 26").select("first_name", "level")
    assert Counter(map(tuple, got.where("table_name = 'users'").select("first_name", "level").collect())) == Counter(map(tuple, users.collect()))
    assert jobs.export_user_data(spark, small_dir, user_id=-5).count() == 0


def test_lookup_opens_one_part(spark, small_dir):
    log = read_table(spark, small_dir, "listen_log")
    wh = Warehouse(spark, new_run_dir(spark, "user_data_test"))
    user_data.store_by_user(wh, log, "listen_log", parts=16)
    stored = wh.read("listen_log")
    assert stored.count() == log.count() and stored.select("user_part").distinct().count() > 8
    rows = user_data.stored_rows(wh, "listen_log", 26, parts=16)
    scan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(user_part" in scan and "EqualTo(userId,26)" in scan
    assert rows.select("user_part").distinct().count() == 1
