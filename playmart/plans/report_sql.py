"""Expected-result SQL (DuckDB dialect) stating what the log reports return.

Written for clarity over one machine's worth of rows: global windows per user or session
are fine here. The Spark jobs compute the same results without single-key windows.
Shorthands ``ms_day(x)`` (UTC date) and ``ms_ts(x)`` (zone-less timestamp) of epoch
milliseconds are expanded in place, so every constant is one plain SELECT statement.
"""

_SHORTHANDS = {
    "ms_ts": "make_timestamp(cast({} as bigint) * 1000)",
    "ms_day": "cast(make_timestamp(cast({} as bigint) * 1000) as date)",
}


def _expand(sql: str) -> str:
    """Replace each shorthand call by its expression, matching parentheses."""
    for name, template in _SHORTHANDS.items():
        token = name + "("
        while token in sql:
            start = sql.index(token)
            depth, i = 1, start + len(token)
            while depth:
                depth += {"(": 1, ")": -1}.get(sql[i], 0)
                i += 1
            sql = sql[:start] + template.format(sql[start + len(token) : i - 1]) + sql[i:]
    return sql

SESSION_ORDER = ("ts nulls first, itemInSession nulls first, page nulls first, artist nulls first, "
                 "song nulls first, length nulls first, level nulls first, auth nulls first, "
                 "status nulls first")

_DISTINCT_RECORDS = """
select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level,
       location, method, page, registration, sessionId, song, status, ts, userAgent, userId
from listen_log
"""

SESSION_SUMMARIES_SQL = f"""
select cast(sessionId as bigint) as session_id, userId as user_id,
       ms_ts(min(ts)) as started_at, ms_ts(max(ts)) as ended_at, count(*) as events,
       count(*) filter (where page = 'NextSong') as plays,
       cast(coalesce(sum(cast(length as decimal(18,5))) filter (where page = 'NextSong'), 0)
            as decimal(38,5)) as seconds,
       count(distinct page) as pages
from ({_DISTINCT_RECORDS}) group by sessionId, userId
"""

GAP_SESSIONS_SQL = f"""
with r as (select * from ({_DISTINCT_RECORDS}) where userId is not null and userId <> ''),
f as (
  select *, case when lag(ts) over (partition by userId order by ts) is null
                   or ts - lag(ts) over (partition by userId order by ts) > 1800000
                 then 1 else 0 end as st
  from r
), n as (
  select *, sum(st) over (partition by userId order by ts
                          rows between unbounded preceding and current row) as session_no
  from f
)
select cast(userId as integer) as user_id, cast(session_no as integer) as session_no,
       ms_ts(min(ts)) as started_at, ms_ts(max(ts)) as ended_at, count(*) as events,
       count(*) filter (where page = 'NextSong') as plays,
       count(distinct sessionId) as app_sessions
from n group by userId, session_no
"""

SKIP_RATES_SQL = f"""
with r as (
  select *, lead(ts) over (partition by sessionId, userId order by {SESSION_ORDER}) as nts
  from ({_DISTINCT_RECORDS})
)
select artist, song, count(*) as followed,
       count(*) filter (where nts < ts + cast(length as decimal(18,5)) * 1000) as skipped,
       count(*) filter (where nts < ts + cast(length as decimal(18,5)) * 1000) / count(*) as skip_rate
from r where page = 'NextSong' and length is not null and nts is not null
group by artist, song
"""

THUMBS_SQL = f"""
with r as (
  select *, row_number() over (partition by sessionId, userId order by {SESSION_ORDER}) as pos
  from ({_DISTINCT_RECORDS})
), credit as (
  select t.page, (select p.artist from r p where p.sessionId = t.sessionId and p.userId = t.userId
                    and p.pos < t.pos and p.page = 'NextSong' and p.artist is not null
                    and p.song is not null order by p.pos desc limit 1) as artist,
                 (select p.song from r p where p.sessionId = t.sessionId and p.userId = t.userId
                    and p.pos < t.pos and p.page = 'NextSong' and p.artist is not null
                    and p.song is not null order by p.pos desc limit 1) as song
  from r t where t.page in ('Thumbs Up', 'Thumbs Down')
)
select artist, song, count(*) filter (where page = 'Thumbs Up') as thumbs_up,
       count(*) filter (where page = 'Thumbs Down') as thumbs_down,
       count(*) filter (where page = 'Thumbs Up') - count(*) filter (where page = 'Thumbs Down') as net
from credit where artist is not null group by artist, song
"""

LEVEL_PERIODS_SQL = """
with r as (
  select cast(userId as integer) as user_id, ts, level from listen_log
  where userId is not null and userId <> '' and level is not null
), f as (
  select *, case when lag(level) over (partition by user_id order by ts, level) is distinct from level
                 then 1 else 0 end as st from r
), n as (
  select *, sum(st) over (partition by user_id order by ts, level
                          rows between unbounded preceding and current row) as period from f
), p as (
  select user_id, period, min(level) as level, min(ts) as from_ms, count(*) as rows
  from n group by user_id, period
)
select user_id, level, ms_ts(from_ms) as valid_from,
       ms_ts(lead(from_ms) over (partition by user_id order by period)) as valid_to, rows
from p
"""

LEVEL_CHANGES_SQL = """
with s as (
  select cast(userId as integer) as user_id, ts, page, min(level) as level_before
  from listen_log
  where page in ('Submit Upgrade', 'Submit Downgrade') and userId is not null and userId <> ''
  group by 1, 2, 3
), l as (
  select cast(userId as integer) as user_id, ts, level from listen_log
  where userId is not null and userId <> '' and level is not null
)
select s.user_id, ms_ts(s.ts) as changed_at,
       case when s.page = 'Submit Upgrade' then 'upgrade' else 'downgrade' end as direction,
       s.level_before,
       (select min(l.level) from l where l.user_id = s.user_id and l.ts = (
          select min(l2.ts) from l l2 where l2.user_id = s.user_id and l2.ts > s.ts)) as level_after
from s
"""

ACTIVITY_STREAKS_SQL = """
with d as (
  select distinct cast(userId as integer) as user_id, ms_day(ts) as day from listen_log
  where page = 'NextSong' and userId is not null and userId <> ''
), g as (
  select *, day - cast(row_number() over (partition by user_id order by day) as integer) as grp from d
), s as (
  select user_id, grp, count(*) as len, min(day) as start from g group by user_id, grp
)
select user_id, cast(sum(len) as integer) as active_days, cast(max(len) as integer) as longest_streak,
       min(start) filter (where len = (select max(len) from s s2 where s2.user_id = s.user_id))
         as streak_start
from s group by user_id
"""

CHURNED_USERS_SQL = """
with c as (
  select cast(userId as integer) as user_id,
         min(struct_pack(ts := ts, level := level, reg := registration)) as c
  from listen_log
  where page = 'Cancellation Confirmation' and userId is not null and userId <> ''
  group by 1
)
select user_id, ms_ts(c.ts) as churned_at, c.level as last_level,
       (select count(*) from listen_log l where cast(nullif(l.userId, '') as integer) = c.user_id
          and l.page = 'NextSong' and l.ts < c.ts) as plays_before,
       cast(floor((c.ts - c.reg) / 86400000) as integer) as tenure_days
from c
"""

DAILY_ACTIVE_USERS_SQL = """
select ms_day(ts) as day, count(distinct userId) as active_users, count(*) as plays,
       count(distinct userId) filter (where level = 'paid') as paid_users
from listen_log where page = 'NextSong' and userId is not null and userId <> ''
group by 1
"""

LATE_RECORDS_SQL = """
with r as (
  select src_file, cast(regexp_extract(src_file, '(\\d{4}-\\d{2}-\\d{2})', 1) as date) as file_day,
         ms_day(ts) as day from listen_log
)
select src_file, file_day, count(*) as records, count(*) filter (where day < file_day) as late_records,
       count(*) filter (where day > file_day) as early_records,
       cast(coalesce(max(file_day - day) filter (where day < file_day), 0) as integer) as max_days_late
from r group by src_file, file_day
"""

HOURLY_MOVING_AVERAGE_SQL = """
with c as (
  select ts - (ts % 3600000) as h, count(*) as plays from listen_log where page = 'NextSong' group by 1
), g as (
  select unnest(range((select min(h) from c), (select max(h) from c) + 1, 3600000)) as h
), f as (
  select g.h, coalesce(c.plays, 0) as plays from g left join c using (h)
)
select ms_ts(h) as hour_start, cast(plays as bigint) as plays,
       avg(plays) over (order by h rows between 23 preceding and current row) as avg_24h
from f
"""

RETENTION_SQL = """
with r as (select * from listen_log where userId is not null and userId <> ''),
c as (
  select cast(userId as integer) as user_id,
         date_trunc('week', ms_day(cast(min(registration) as bigint)))::date as cohort_week
  from r group by 1 having min(registration) is not null
), a as (
  select distinct cast(userId as integer) as user_id, date_trunc('week', ms_day(ts))::date as week
  from r where page = 'NextSong'
)
select c.cohort_week, cast((a.week - c.cohort_week) / 7 as integer) as week_offset,
       count(distinct a.user_id) as users,
       (select count(*) from c c2 where c2.cohort_week = c.cohort_week) as cohort_size
from a join c using (user_id) group by 1, 2
"""

PLAYS_BY_STATE_SQL = """
with r as (
  select userId, case when location is not null and contains(location, ', ')
                      then list_distinct(string_split(split_part(location, ', ', -1), '-'))
                      else ['unknown'] end as states
  from listen_log where page = 'NextSong'
)
select state, count(*) as plays,
       count(distinct userId) filter (where userId is not null and userId <> '') as listeners
from (select unnest(states) as state, userId from r) group by state
"""

MONTHLY_ACTIVE_USERS_SQL = """
with p as (
  select userId, date_trunc('month', ms_day(ts))::date as month from listen_log
  where page = 'NextSong' and userId is not null and userId <> ''
), f as (select userId, min(month) as month from p group by userId)
select a.month, a.active_users, coalesce(n.new_users, 0) as new_users
from (select month, count(distinct userId) as active_users from p group by month) a
left join (select month, count(*) as new_users from f group by month) n using (month)
"""

PLAYS_BY_LEVEL_DAY_SQL = """
select ms_day(ts) as day, level, count(*) as plays,
       count(distinct userId) filter (where userId is not null and userId <> '') as listeners
from listen_log where page = 'NextSong' group by 1, 2
"""

WEEKEND_SHARE_SQL = """
select cast(userId as integer) as user_id,
       count(*) filter (where dayofweek(ms_day(ts)) in (0, 6)) as weekend_plays,
       count(*) filter (where dayofweek(ms_day(ts)) not in (0, 6)) as weekday_plays,
       count(*) filter (where dayofweek(ms_day(ts)) in (0, 6)) / count(*) as weekend_share
from listen_log where page = 'NextSong' and userId is not null and userId <> '' group by 1
"""

LISTENING_TIME_SQL = """
select cast(userId as integer) as user_id, ms_day(ts) as day, count(*) as plays,
       cast(sum(cast(length as decimal(18,5))) as decimal(38,5)) as seconds,
       count(distinct (artist, song)) filter (where artist is not null and song is not null) as distinct_songs
from listen_log where page = 'NextSong' and userId is not null and userId <> '' group by 1, 2
"""

TOP_SONGS_PER_USER_SQL = """
with c as (
  select cast(userId as integer) as user_id, artist, song, count(*) as plays from listen_log
  where page = 'NextSong' and userId is not null and userId <> '' and artist is not null and song is not null
  group by 1, 2, 3
), r as (
  select *, row_number() over (partition by user_id order by plays desc, song, artist) as rank from c
)
select user_id, cast(rank as integer) as rank, artist, song, plays from r where rank <= 3
"""

PLATFORMS_SQL = """
with r as (
  select userId, case when userAgent is null then 'unknown'
    when contains(userAgent, 'iPhone') then 'iPhone' when contains(userAgent, 'iPad') then 'iPad'
    when contains(userAgent, 'Android') then 'Android' when contains(userAgent, 'Windows NT') then 'Windows'
    when contains(userAgent, 'Macintosh') then 'Mac' when contains(userAgent, 'Linux') then 'Linux'
    else 'other' end as platform
  from listen_log where page = 'NextSong'
)
select platform, count(*) as plays,
       count(distinct userId) filter (where userId is not null and userId <> '') as users
from r group by platform
"""

ERROR_RATES_SQL = """
select ms_day(ts) as day, count(*) as requests, count(*) filter (where status = 404) as errors,
       count(*) filter (where status = 307) as redirects,
       count(*) filter (where status = 404) / count(*) as error_rate,
       count(distinct page) filter (where status = 404) as error_pages
from listen_log group by 1
"""

ADS_PER_FREE_USER_SQL = """
select cast(userId as integer) as user_id, count(*) filter (where page = 'Roll Advert') as adverts,
       count(*) filter (where page = 'NextSong') as free_plays,
       case when count(*) filter (where page = 'NextSong') > 0
            then 100 * count(*) filter (where page = 'Roll Advert') / count(*) filter (where page = 'NextSong') end
         as ads_per_100_plays
from listen_log where userId is not null and userId <> '' and level = 'free' group by 1
"""

UPGRADE_FUNNEL_SQL = """
with u as (
  select userId, min(ts) filter (where page = 'Upgrade') as fv,
         max(ts) filter (where page = 'Submit Upgrade') as ls
  from listen_log where userId is not null and userId <> '' group by userId
)
select date_trunc('month', ms_day(fv))::date as month, count(*) as visitors,
       count(*) filter (where ls >= fv) as converted, count(*) filter (where ls >= fv) / count(*) as rate
from u where fv is not null group by 1
"""

REPEAT_LISTENS_SQL = """
with d as (
  select distinct artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId
  from listen_log
  where page = 'NextSong' and userId is not null and userId <> '' and artist is not null and song is not null
)
select cast(userId as integer) as user_id, ms_day(ts) as day, artist, song, count(*) as plays
from d group by 1, 2, 3, 4 having count(*) >= 2
"""

DELIVERED_RECORDS_SQL = """
select artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, status, ts, userAgent, userId, count(*) as copies,
       min(src_file) as first_file
from listen_log
group by all
"""

CATALOG_FANOUT_SQL = """
with k as (
  select artist_name, title, cast(duration as decimal(18,5)) as duration, song_id from song_catalog
  where artist_name is not null and title is not null and duration is not null
)
select artist_name, title, duration, list_sort(list(distinct song_id) filter (where song_id is not null)) as song_ids,
       count(*) as files
from k group by 1, 2, 3 having count(distinct song_id) >= 2
"""

USER_SONG_COUNTS_SQL = """
with plays as (
  select *, make_timestamp((ts - (ts % 1000 + 1000) % 1000) * 1000) as start_time
  from listen_log where page = 'NextSong'
), f as (
  select distinct p.start_time, cast(nullif(p.userId, '') as integer) as user_id, p.level,
         c.song_id, c.artist_id, cast(p.sessionId as integer) as session_id, p.location, p.userAgent
  from plays p join song_catalog c on p.artist = c.artist_name and p.song = c.title
   and cast(p.length as decimal(18,5)) = cast(c.duration as decimal(18,5))
)
select user_id, song_id, count(*) as plays, min(start_time) as first_played, max(start_time) as last_played
from f where song_id is not null group by 1, 2
"""

LIST_SOURCE_FILES_SQL = """
select file_path, 'log' as kind, count(*) as lines, cast(sum(octet_length(encode(line)) + 1) as bigint) as bytes,
       cast(regexp_extract(file_path, '(\\d{4}-\\d{2}-\\d{2})', 1) as date) as file_day
from log_drops group by file_path
union all
select file_path, 'song', 1, octet_length(encode(coalesce(body, ''))), null from song_drops
"""

CURRENT_LEVEL_SQL = """
select cast(userId as integer) as user_id, max(struct_pack(t := ts, l := level)).l as level,
       ms_ts(max(struct_pack(t := ts, l := level)).t) as since_row_at
from listen_log where userId is not null and userId <> '' and level is not null
group by 1
"""


for _name in [n for n in list(globals()) if n.endswith("_SQL")]:
    globals()[_name] = _expand(globals()[_name])
