"""DuckDB SQL that states what the jobs compute, over the same tables registered as views
(``plays``, ``play_messages``, ``count_log``, ``committed_offsets``). Tests run each
statement in DuckDB and compare its rows with the Spark job's.

Event times become microseconds since the epoch: the text must match the strict ISO
pattern, then a zone-less time gets ``+00:00`` (a bare date ``T00:00:00+00:00``) and is
cast to ``TIMESTAMPTZ``. Windows are that number floored to the window length, formatted
with ``make_timestamp``, so no session time zone is involved.
"""

# Strict event-time text (RE2 syntax), the same rule the Spark jobs apply.
_ISO = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?"


def _event_us(t: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_ISO}') THEN epoch_us(try_cast("
        f"CASE WHEN length({t}) = 10 THEN {t} || 'T00:00:00+00:00' "
        rf"WHEN regexp_matches({t}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {t} "
        f"ELSE {t} || '+00:00' END AS TIMESTAMPTZ)) END)"
    )


def _floor(us: str, width: int) -> str:
    return f"({us} - ((({us} % {width}) + {width}) % {width}))"


def _fmt(us: str) -> str:
    return f"strftime(make_timestamp({us}), '%Y-%m-%d %H:%M:%S')"


_MINUTE = 60_000_000
_HOUR = 3_600_000_000


def _field(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE WHEN NOT usable THEN NULL "
        f"WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) "
        f"WHEN json_type(j, {path}) IS NULL OR json_type(j, {path}) = 'NULL' THEN NULL "
        f"ELSE json_extract(j, {path})::VARCHAR END"
    )


# Every topic message decoded: usable when valid UTF-8 and one strict JSON object.
_DECODED = f"""
msgs AS (SELECT kafka_partition, msg_offset, topic, broker_ts, value, try(decode(value)) AS s FROM play_messages),
chk AS (SELECT *, coalesce(json_valid(s), false) AS v FROM msgs),
dec AS (SELECT *, v AND json_type(CASE WHEN v THEN s ELSE 'null' END) = 'OBJECT' AS usable FROM chk),
js AS (SELECT *, CASE WHEN usable THEN s ELSE '{{}}' END AS j FROM dec),
decoded AS (
  SELECT kafka_partition, msg_offset, topic, broker_ts, value, usable,
         {_field('user_id')} AS user_id, {_field('track_id')} AS track_id,
         {_field('genre')} AS genre, {_field('timestamp')} AS "timestamp"
  FROM js),
events AS (SELECT *, {_event_us('"timestamp"')} AS us FROM decoded WHERE usable)"""


def _window_counts(source: str, width: int = _MINUTE, genre: str = "genre", keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""SELECT {k}{_fmt('ws')} AS window_start, {_fmt(f'ws + {width}')} AS window_end,
       g AS genre, count(*)::BIGINT AS "count"
FROM (SELECT {k}{genre} AS g, {_floor('us', width)} AS ws FROM {source} WHERE us IS NOT NULL)
GROUP BY {k}ws, g"""


_TIMED_PLAYS = f"""timed AS (SELECT *, {_event_us('"timestamp"')} AS us FROM plays)"""


def _ranked(totals: str) -> str:
    return f"""SELECT (row_number() OVER (ORDER BY total_plays DESC, genre ASC NULLS LAST))::INTEGER AS rank,
       genre, total_plays FROM ({totals})"""


# --- plays -------------------------------------------------------------------------------

WINDOW_GENRE_COUNTS_SQL = f"WITH {_TIMED_PLAYS} {_window_counts('timed')}"

HOURLY_GENRE_COUNTS_SQL = f"WITH {_TIMED_PLAYS} {_window_counts('timed', _HOUR)}"

BATCH_PARTIAL_COUNTS_SQL = f"""WITH {_TIMED_PLAYS}, b AS (SELECT *, floor(seq / 10)::BIGINT AS batch_id FROM timed)
{_window_counts('b', keys='batch_id')}"""

FILE_BATCH_PARTIAL_COUNTS_SQL = f"""WITH {_TIMED_PLAYS},
files AS (SELECT file_name, row_number() OVER (ORDER BY min(file_mtime), file_name)::BIGINT AS batch_no
          FROM plays GROUP BY file_name),
b AS (SELECT timed.*, files.batch_no FROM timed JOIN files USING (file_name))
{_window_counts('b', keys='batch_no')}"""

GENRE_TOTALS_DIRECT_SQL = f"""WITH {_TIMED_PLAYS}
{_ranked("SELECT genre, count(*)::BIGINT AS total_plays FROM timed WHERE us IS NOT NULL GROUP BY genre")}"""

PARSE_EVENT_TIME_SQL = f"""WITH {_TIMED_PLAYS}
SELECT seq, make_timestamp(us) AS event_time FROM timed WHERE us IS NOT NULL"""

RENDER_EVENT_TIME_SQL = f"""WITH {_TIMED_PLAYS}
SELECT seq, strftime(make_timestamp(us), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN ((us % 1000000) + 1000000) % 1000000 <> 0
               THEN '.' || lpad((((us % 1000000) + 1000000) % 1000000)::VARCHAR, 6, '0') ELSE '' END AS iso_time
FROM timed WHERE us IS NOT NULL"""

# Compact JSON with the four keys in order; Spark's to_json writes the same text.
ENCODE_PLAY_EVENTS_SQL = """SELECT seq, to_json({'user_id': user_id, 'track_id': track_id, 'genre': genre,
                      'timestamp': "timestamp"})::VARCHAR AS value FROM plays"""

PLAY_EVENT_FIELDS_SQL = """SELECT user_id, track_id, genre, "timestamp" FROM plays"""

RESULTS_CSV_ROUNDTRIP_SQL = f"""WITH {_TIMED_PLAYS}
SELECT window_start, window_end, NULLIF(genre, '') AS genre, "count" FROM ({_window_counts('timed')})"""

# Counts per window and genre after the results log's CSV round trip (empty genre -> NULL).
PLAYS_MERGED_LOG_SQL = f"""WITH {_TIMED_PLAYS} {_window_counts('timed', genre="NULLIF(genre, '')")}"""

PLAYS_RANKING_AFTER_LOG_SQL = f"""WITH {_TIMED_PLAYS}
{_ranked("SELECT NULLIF(genre, '') AS genre, count(*)::BIGINT AS total_plays FROM timed WHERE us IS NOT NULL GROUP BY 1")}"""

# --- results log ---------------------------------------------------------------------------

GENRE_TOTALS_SQL = """SELECT genre, sum("count")::BIGINT AS total_plays FROM count_log
WHERE "count" IS NOT NULL GROUP BY genre"""

GENRE_RANKING_SQL = _ranked(GENRE_TOTALS_SQL)

TOP_GENRES_SQL = f"SELECT * FROM ({GENRE_RANKING_SQL}) WHERE rank <= 20"

GENRE_TOTALS_WITHOUT_RETRIES_SQL = _ranked(
    """SELECT genre, sum("count")::BIGINT AS total_plays
FROM (SELECT DISTINCT batch_id, window_start, window_end, genre, "count" FROM count_log WHERE "count" IS NOT NULL)
GROUP BY genre"""
)

COMPACT_RESULTS_LOG_SQL = """SELECT window_start, window_end, genre, sum("count")::BIGINT AS "count"
FROM count_log WHERE "count" IS NOT NULL GROUP BY window_start, window_end, genre"""

MERGE_COUNTS_INTO_COMPACTED_SQL = f"""WITH {_TIMED_PLAYS},
old AS (SELECT window_start, window_end, NULLIF(genre, '') AS genre, "count"
        FROM (SELECT DISTINCT batch_id, window_start, window_end, genre, "count" FROM count_log WHERE "count" IS NOT NULL)),
new AS (SELECT window_start, window_end, NULLIF(genre, '') AS genre, "count" FROM ({_window_counts('timed')}))
SELECT window_start, window_end, genre, sum("count")::BIGINT AS "count"
FROM (SELECT * FROM old UNION ALL SELECT * FROM new) GROUP BY window_start, window_end, genre"""

# --- topic -----------------------------------------------------------------------------------

DECODE_PLAY_MESSAGES_SQL = f"""WITH {_DECODED}
SELECT kafka_partition, msg_offset, user_id, track_id, genre, "timestamp", NOT usable AS corrupt FROM decoded"""

CORRUPT_MESSAGE_QUARANTINE_SQL = f"""WITH {_DECODED}
SELECT kafka_partition, msg_offset, make_timestamp(epoch_us(broker_ts)) AS broker_ts, value FROM decoded WHERE NOT usable"""

UNTIMED_MESSAGE_REPORT_SQL = f"""WITH {_DECODED}
SELECT kafka_partition, msg_offset, "timestamp" FROM events WHERE us IS NULL"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {_DECODED}
SELECT {_fmt('ws')} AS window_start, {_fmt(f'ws + {_MINUTE}')} AS window_end, genre,
       count(*)::BIGINT AS "count",
       count(*) FILTER (WHERE epoch_us(broker_ts) >= ws + {_MINUTE} + 60000000)::BIGINT AS late_count
FROM (SELECT genre, broker_ts, {_floor('us', _MINUTE)} AS ws FROM events WHERE us IS NOT NULL)
GROUP BY ws, genre"""

TOPIC_BATCH_PARTIAL_COUNTS_SQL = f"""WITH {_DECODED},
b AS (SELECT e.*, ((e.msg_offset - f.first) // 10)::BIGINT AS batch_no
      FROM events e JOIN (SELECT topic, kafka_partition, min(msg_offset) AS first FROM play_messages GROUP BY 1, 2) f
      USING (topic, kafka_partition))
{_window_counts('b', keys='kafka_partition, batch_no')}"""

_RESTART = """restart AS (
  SELECT topic, kafka_partition, next_offset AS restart_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY committed_at DESC, commit_id DESC) AS rn
    FROM committed_offsets) WHERE rn = 1)"""

CONSUMER_LAG_SQL = f"""WITH {_RESTART}
SELECT m.kafka_partition, coalesce(max(r.restart_offset), min(m.msg_offset))::BIGINT AS restart_offset,
       (max(m.msg_offset) + 1)::BIGINT AS end_offset,
       count(*) FILTER (WHERE r.restart_offset IS NULL OR m.msg_offset >= r.restart_offset)::BIGINT AS pending
FROM play_messages m LEFT JOIN restart r USING (topic, kafka_partition)
GROUP BY m.topic, m.kafka_partition"""

RESUME_AFTER_STOP_SQL = f"""WITH {_DECODED}, {_RESTART},
pending AS (SELECT e.* FROM events e LEFT JOIN restart r USING (topic, kafka_partition)
            WHERE r.restart_offset IS NULL OR e.msg_offset >= r.restart_offset)
{_window_counts('pending')}"""

# Whole topic counted, as a reader of the results log sees it (empty genre -> NULL).
TOPIC_MERGED_LOG_SQL = f"""WITH {_DECODED}
{_window_counts('events', genre="NULLIF(genre, '')")}"""

# A message is a retry when the one before it with the same payload arrived at most 20 seconds earlier.
STREAM_COUNTS_WITHOUT_RETRIES_SQL = f"""WITH {_DECODED},
arrivals AS (SELECT *, broker_ts - lag(broker_ts) OVER (PARTITION BY value ORDER BY broker_ts, kafka_partition, msg_offset) AS pause FROM events),
counted AS (SELECT * FROM arrivals WHERE pause IS NULL OR pause > INTERVAL 20 SECOND)
{_window_counts('counted', genre="NULLIF(genre, '')")}"""

TOPIC_GENRE_RANKING_SQL = f"""WITH {_DECODED}
{_ranked("SELECT NULLIF(genre, '') AS genre, count(*)::BIGINT AS total_plays FROM events WHERE us IS NOT NULL GROUP BY 1")}"""

STREAM_BATCH_PARTIAL_COUNTS_SQL = f"""WITH {_DECODED},
placed AS (SELECT *, row_number() OVER (ORDER BY broker_ts, kafka_partition, msg_offset) - 1 AS pos FROM decoded),
b AS (SELECT p.*, {_event_us('"timestamp"')} AS us, (pos // 10 + 1)::BIGINT AS batch_no FROM placed p WHERE usable)
{_window_counts('b', keys='batch_no')}"""

FAILFAST_DECODE_SQL = f"""WITH {_DECODED},
placed AS (SELECT *, row_number() OVER (ORDER BY broker_ts, kafka_partition, msg_offset) AS pos FROM decoded),
stop AS (SELECT coalesce(min(pos), 9223372036854775807) AS first_bad FROM placed WHERE NOT usable)
SELECT kafka_partition, msg_offset, user_id, track_id, genre, "timestamp" FROM placed, stop WHERE pos < first_bad"""

REPEATED_PAYLOAD_REPORT_SQL = """SELECT kafka_partition, msg_offset, first_partition, first_offset FROM (
  SELECT kafka_partition, msg_offset,
         first_value(kafka_partition) OVER w AS first_partition, first_value(msg_offset) OVER w AS first_offset,
         row_number() OVER w AS place
  FROM play_messages WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY topic, value ORDER BY broker_ts, kafka_partition, msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE place > 1"""

UNUSABLE_MESSAGE_SUMMARY_SQL = f"""WITH {_DECODED}
SELECT kafka_partition, strftime(make_timestamp(epoch_us(broker_ts) - ((epoch_us(broker_ts) % {_HOUR}) + {_HOUR}) % {_HOUR}), '%Y-%m-%d %H:%M:%S') AS hour_start,
       count(*)::BIGINT AS messages, count(*) FILTER (WHERE NOT usable)::BIGINT AS unusable
FROM decoded GROUP BY 1, 2"""

COMMIT_PROGRESS_SQL = f"""WITH {_DECODED},
timed AS (SELECT *, CASE WHEN usable THEN {_event_us('"timestamp"')} END AS us FROM decoded)
SELECT c.commit_id, c.kafka_partition, c.next_offset, c.committed_at,
       make_timestamp(max(us) FILTER (WHERE m.msg_offset < c.next_offset)) AS reached_time,
       count(*) FILTER (WHERE m.msg_offset >= c.next_offset AND m.broker_ts <= c.committed_at)::BIGINT AS pending
FROM (SELECT DISTINCT * FROM committed_offsets) c LEFT JOIN timed m USING (topic, kafka_partition) GROUP BY ALL"""

PAYLOAD_FIELD_PROFILE_SQL = f"""WITH {_DECODED},
texts AS (SELECT broker_ts, decode(value)::JSON AS j FROM decoded WHERE usable),
fields AS (SELECT broker_ts, unnest(map_entries(j::MAP(VARCHAR, JSON))) AS f FROM texts)
SELECT f.key AS field,
       CASE coalesce(json_type(f.value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*)::BIGINT AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM fields GROUP BY 1, 2"""

LAND_TOPIC_EVENTS_SQL = f"""WITH {_DECODED}
SELECT kafka_partition, msg_offset, user_id, track_id, genre, make_timestamp(us) AS event_time,
       make_timestamp(us)::DATE AS event_date FROM events"""

# --- topic and dropped files together ---------------------------------------------------------

_HEARD = f"""{_DECODED}, {_TIMED_PLAYS},
heard AS (SELECT user_id, track_id, genre, us FROM events WHERE us IS NOT NULL
          UNION ALL SELECT user_id, track_id, genre, us FROM timed WHERE us IS NOT NULL)"""

def _sessions(source: str) -> str:
    """CTEs up to ``sessions``: one row per listening session of the timed events in ``source``."""
    return f"""times AS (SELECT user_id, us, count(*) AS n FROM {source} WHERE user_id <> '' AND us IS NOT NULL GROUP BY user_id, us),
gaps AS (SELECT *, us - lag(us) OVER (PARTITION BY user_id ORDER BY us) AS pause FROM times),
numbered AS (SELECT *, sum(CASE WHEN pause < 1800000000 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY us) AS session FROM gaps),
sessions AS (SELECT user_id, session, min(us) AS first_us, max(us) AS last_us, sum(n)::BIGINT AS total_plays FROM numbered GROUP BY user_id, session)"""


_SESSION_ROWS = "SELECT user_id, make_timestamp(first_us) AS session_start, make_timestamp(last_us) AS session_end, total_plays FROM sessions"

LISTENING_SESSIONS_SQL = f"WITH {_HEARD}, {_sessions('heard')} {_SESSION_ROWS}"

STREAM_LISTENING_SESSIONS_SQL = f"WITH {_DECODED}, {_sessions('events')} {_SESSION_ROWS}"

TOP_TRACKS_BY_GENRE_SQL = f"""WITH {_HEARD},
ranked AS (SELECT genre, track_id, count(*)::BIGINT AS total_plays,
                  row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, track_id)::INTEGER AS rank
           FROM heard WHERE track_id <> '' GROUP BY genre, track_id)
SELECT genre, rank, track_id, total_plays FROM ranked WHERE rank <= 20"""

DAILY_GENRE_AUDIENCE_SQL = f"""WITH {_HEARD}
SELECT make_timestamp(us)::DATE AS day, genre, count(DISTINCT NULLIF(user_id, ''))::BIGINT AS listeners, count(*)::BIGINT AS total_plays
FROM heard GROUP BY 1, 2"""

# Running number of sessions over all their starts and ends, with a look at the start of each hour.
PEAK_CONCURRENT_SESSIONS_SQL = f"""WITH {_HEARD}, {_sessions('heard')},
changes AS (SELECT first_us AS instant, 1 AS step FROM sessions UNION ALL SELECT last_us + 1, -1 FROM sessions
            UNION ALL SELECT unnest(range({_floor('first_us', _HOUR)} + {_HOUR}, last_us + 1, {_HOUR})), 0 FROM sessions),
steps AS (SELECT instant, sum(step) AS step FROM changes GROUP BY instant),
running AS (SELECT instant, {_floor('instant', _HOUR)} AS hour, sum(step) OVER (ORDER BY instant) AS n FROM steps),
best AS (SELECT hour, n, instant, row_number() OVER (PARTITION BY hour ORDER BY n DESC, instant) AS place FROM running WHERE n > 0)
SELECT make_timestamp(hour) AS hour_start, n::BIGINT AS peak_sessions, make_timestamp(instant) AS peak_time FROM best WHERE place = 1"""

# Exact counts; estimates equal them for audiences smaller than a summary.
ROLLING_GENRE_AUDIENCE_SQL = f"""WITH {_HEARD},
daily AS (SELECT DISTINCT make_timestamp(us)::DATE AS day, genre, user_id FROM heard WHERE user_id <> ''),
days AS (SELECT DISTINCT day, genre FROM daily)
SELECT d.day, d.genre, count(DISTINCT u.user_id)::BIGINT AS listeners
FROM days d JOIN daily u ON u.genre IS NOT DISTINCT FROM d.genre AND u.day BETWEEN d.day - 6 AND d.day GROUP BY d.day, d.genre"""

TRACKS_PLAYED_TOGETHER_SQL = f"""WITH {_HEARD}, {_sessions('heard')},
played AS (SELECT DISTINCT s.user_id, s.session, h.track_id FROM heard h
           JOIN sessions s ON s.user_id = h.user_id AND h.us BETWEEN s.first_us AND s.last_us WHERE h.track_id <> ''),
several AS (SELECT count(*) AS n FROM (SELECT 1 FROM played GROUP BY user_id, session HAVING count(*) > 1))
SELECT a.track_id AS track_a, b.track_id AS track_b, count(*)::BIGINT AS sessions
FROM played a JOIN played b ON a.user_id = b.user_id AND a.session = b.session AND a.track_id < b.track_id
GROUP BY 1, 2 HAVING count(*) * 1000 >= (SELECT n FROM several)"""

RECOMMEND_TRACKS_SQL = f"""WITH {_HEARD},
played AS (SELECT DISTINCT user_id, track_id FROM heard WHERE user_id <> '' AND track_id <> ''),
sizes AS (SELECT track_id, count(*) AS n FROM played GROUP BY track_id),
several AS (SELECT count(*) AS n FROM (SELECT 1 FROM played GROUP BY user_id HAVING count(*) > 1)),
pairs AS (SELECT a.track_id, b.track_id AS neighbour, count(*) AS n FROM played a
          JOIN played b ON a.user_id = b.user_id AND a.track_id <> b.track_id
          GROUP BY 1, 2 HAVING count(*) * 1000 >= (SELECT n FROM several)),
alike AS (SELECT p.track_id, p.neighbour, floor(p.n / sqrt(a.n::DOUBLE * b.n) * 1000000)::BIGINT AS likeness
          FROM pairs p JOIN sizes a ON a.track_id = p.track_id JOIN sizes b ON b.track_id = p.neighbour
          QUALIFY row_number() OVER (PARTITION BY p.track_id ORDER BY likeness DESC, p.neighbour) <= 50),
chart AS (SELECT track_id, row_number() OVER (ORDER BY n DESC, track_id) AS place FROM sizes QUALIFY place <= 20),
candidates AS (SELECT user_id, neighbour AS track_id, likeness, NULL AS place FROM played JOIN alike USING (track_id)
               UNION ALL SELECT user_id, track_id, 0, place FROM (SELECT DISTINCT user_id FROM played), chart),
scored AS (SELECT user_id, track_id, sum(likeness)::BIGINT AS score, min(place) AS place FROM candidates
           ANTI JOIN played USING (user_id, track_id) GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, CASE WHEN score = 0 THEN place END, track_id)::INTEGER AS rank,
       track_id, score / 1000000 AS score FROM scored QUALIFY rank <= 10"""

LISTENER_RETENTION_SQL = f"""WITH {_HEARD},
days AS (SELECT DISTINCT user_id, make_timestamp(us)::DATE AS day FROM heard WHERE user_id <> ''),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id)
SELECT first_day, (day - first_day)::INTEGER AS days_since, count(*)::BIGINT AS listeners
FROM days JOIN firsts USING (user_id) GROUP BY 1, 2"""

DAILY_GENRE_TREND_SQL = r"""WITH
days AS (SELECT CASE WHEN regexp_full_match(window_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_cast(window_start AS TIMESTAMP)::DATE END AS day, genre, "count" FROM count_log),
totals AS (SELECT day, genre, sum("count")::BIGINT AS total_plays FROM days
           WHERE day IS NOT NULL AND "count" IS NOT NULL GROUP BY day, genre),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_plays DESC, genre ASC NULLS LAST)::INTEGER AS rank FROM totals)
SELECT t.day, t.genre, t.total_plays, t.rank, p.total_plays AS previous_plays, p.rank AS previous_rank
FROM ranked t LEFT JOIN ranked p ON p.day = t.day - 1 AND p.genre IS NOT DISTINCT FROM t.genre"""
