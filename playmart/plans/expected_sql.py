"""Expected-result SQL (DuckDB dialect) stating what the star jobs return.

Each constant computes one job's result directly from the source tables, registered as
views under their own names. Tests run them in DuckDB and compare with the Spark jobs.
Lengths and durations become exact decimals before any comparison, times are cut to the
second with integer arithmetic, and text is compared by bytes.
"""

STAR_PLAYS_CTE = """
with plays as (
  select *, cast(length as decimal(18,5)) as len5,
         make_timestamp((ts - (ts % 1000 + 1000) % 1000) * 1000) as start_time
  from listen_log where page = 'NextSong'
), cat as (
  select *, cast(duration as decimal(18,5)) as dur5 from song_catalog
), candidates as (
  select distinct p.start_time, cast(nullif(p.userId, '') as integer) as user_id, p.level,
         c.song_id, c.artist_id, cast(p.sessionId as integer) as session_id, p.location,
         p.userAgent as user_agent
  from plays p join cat c
    on p.artist = c.artist_name and p.song = c.title and p.len5 = c.dur5
)
"""

SONGPLAYS_WITH_DENSE_IDS_SQL = STAR_PLAYS_CTE + """
select cast(row_number() over (order by start_time nulls first, user_id nulls first,
         level nulls first, song_id nulls first, artist_id nulls first,
         session_id nulls first, location nulls first, user_agent nulls first) - 1 as bigint)
         as songplay_id, *
from candidates
"""

USERS_OF_PLAYS_SQL = """
select distinct cast(userId as integer) as user_id, firstName as first_name,
       lastName as last_name, gender, level
from listen_log
where page = 'NextSong' and userId is not null and userId <> ''
"""

SONGS_OF_CATALOG_SQL = """
select distinct song_id, title, artist_id, cast(year as integer) as year,
       cast(duration as decimal(18,5)) as duration
from song_catalog where song_id is not null
"""

ARTISTS_OF_CATALOG_SQL = """
select distinct artist_id, artist_name as name, artist_location as location,
       cast(artist_latitude as decimal(9,5)) as latitude,
       cast(artist_longitude as decimal(9,5)) as longitude
from song_catalog where artist_id is not null
"""

PLAY_SECONDS_SQL = """
with s as (
  select distinct make_timestamp((ts - (ts % 1000 + 1000) % 1000) * 1000) as start_time
  from listen_log where page = 'NextSong'
)
select start_time, cast(hour(start_time) as integer) as hour,
       cast(day(start_time) as integer) as day, cast(weekofyear(start_time) as integer) as week,
       cast(month(start_time) as integer) as month, cast(year(start_time) as integer) as year,
       dayname(start_time) as weekday
from s
"""

PLAY_CATALOG_PAIRS_SQL = """
select l.ts, l.userId, l.sessionId, l.itemInSession, c.src_file as catalog_file,
       c.song_id, c.artist_id
from listen_log l join song_catalog c
  on l.artist = c.artist_name and l.song = c.title
 and cast(l.length as decimal(18,5)) = cast(c.duration as decimal(18,5))
where l.page = 'NextSong'
"""

EPOCH_MILLIS_AS_TIME_SQL = """
select ts, make_timestamp(ts * 1000) as event_time,
       make_timestamp((ts - (ts % 1000 + 1000) % 1000) * 1000) as start_time
from (select distinct ts from listen_log)
"""

WEEKEND_TOP_TITLES_SQL = STAR_PLAYS_CTE + """
, songs as (""" + SONGS_OF_CATALOG_SQL + """)
, time as (""" + PLAY_SECONDS_SQL + """)
, counts as (
  select s.title, count(*) as count
  from candidates f join songs s on s.song_id = f.song_id
  join time t on f.start_time = t.start_time
  where t.weekday in ('Saturday', 'Sunday')
  group by s.title
)
select cast(row_number() over (order by count desc, title) as integer) as rank, title,
       cast(count as bigint) as count
from counts order by count desc, title limit 10
"""

_STAR = STAR_PLAYS_CTE + """
, songs as (""" + SONGS_OF_CATALOG_SQL + """)
, time as (""" + PLAY_SECONDS_SQL + """)
"""

SONGS_NEVER_PLAYED_SQL = _STAR + """
select song_id, min(title) as title, min(artist_id) as artist_id, count(*) as versions
from songs where song_id not in (select song_id from candidates where song_id is not null)
group by song_id
"""

TOP_TITLES_BY_HOUR_SQL = _STAR + """
, c as (
  select t.hour, s.title, count(*) as plays
  from candidates f join songs s on s.song_id = f.song_id join time t on t.start_time = f.start_time
  group by 1, 2
), r as (select *, row_number() over (partition by hour order by plays desc, title) as rank from c)
select hour, cast(rank as integer) as rank, title, plays from r where rank <= 5
"""

TOP_ARTISTS_SQL = _STAR + """
, c as (
  select artist_id, count(*) as plays, count(distinct user_id) as listeners
  from candidates where artist_id is not null group by 1
), top as (
  select *, row_number() over (order by plays desc, artist_id) as rank from c
)
select cast(rank as integer) as rank, top.artist_id,
       (select min(artist_name) from song_catalog sc where sc.artist_id = top.artist_id) as name,
       plays, listeners
from top where rank <= 20
"""

WEEKDAY_HOUR_GRID_SQL = _STAR + """
select t.weekday, t.hour, count(*) as plays, count(distinct f.user_id) as listeners
from candidates f join time t on t.start_time = f.start_time group by 1, 2
"""

RELEASE_DECADES_SQL = _STAR + """
select case when s.year is not null and s.year <> 0 then cast(floor(s.year / 10) * 10 as integer) end as decade,
       count(*) as plays, count(distinct s.song_id) as songs, count(distinct f.user_id) as listeners
from candidates f join songs s on s.song_id = f.song_id group by 1
"""
