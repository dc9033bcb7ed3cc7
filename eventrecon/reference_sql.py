"""Reference SQL for the report jobs, in DuckDB's dialect.

Each constant states what one job of ``eventrecon.jobs`` returns, as a plain
SQL query over the lake tables registered as views under their own names
(``log_messages``, ``warehouse_events``, ``log_streams``, ``log_nodes``,
``check_runs``).  The tests run both and compare the results; the SQL is a
second, independent statement of each report, written for clarity rather
than speed.  Times are returned as UTC timestamps without a zone.

DuckDB's regular expressions know only ASCII whitespace, so the token
separator is spelled out: the characters that split words in log messages
(tab to carriage return, U+001C to U+001F, space, U+0085, U+00A0, U+1680,
U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000).
"""

from __future__ import annotations

# Characters that separate tokens in a log message, as an RE2 class body.
_SEP = r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Text that means "no value" in identifier fields.
_NA = "('', 'null', 'None', 'NA', 'nan', 'N/A')"

_PHRASE = "install_create_vector_check"
_TITLE = "app install checks"


def _field(name: str, message: str = "message") -> str:
    """Verbatim value of the last ``name=`` token, or NULL."""
    return f"regexp_extract_all({message}, '(?:^|[{_SEP}]){name}=([^{_SEP}]*)', 1)[-1]"


def _typed(raw: str) -> str:
    """Exact BIGINT of optional '+' then digits, else NULL."""
    return f"CASE WHEN regexp_full_match({raw}, '[+]?[0-9]+') THEN TRY_CAST({raw} AS BIGINT) END"


def _utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


def _window(as_of: str = "2026-02-16 00:00:00", hours: int = 72, key: str = "payment_account_id") -> str:
    """CTEs ``w`` (window rows with key k and device), ``d`` (delivered keys), ``m`` (missing rows)."""
    return f"""
w AS (
    SELECT message_id, "timestamp", source, stream_id, message,
           {_typed(_field(key))} AS k,
           {_field("device_id")} AS raw_device
    FROM log_messages
    WHERE stream_id IN (SELECT stream_id FROM log_streams WHERE title = '{_TITLE}')
      AND strpos(message, '{_PHRASE}') > 0
      AND "timestamp" BETWEEN TIMESTAMPTZ '{as_of}+00' - INTERVAL {hours} HOUR AND TIMESTAMPTZ '{as_of}+00'
),
aligned AS (
    SELECT datetime, {key} AS k
    FROM warehouse_events
    WHERE "date" >= CAST(timezone('UTC', TIMESTAMPTZ '{as_of}+00' - INTERVAL {hours} HOUR) AS DATE)
      AND event = 'install_create'
      AND {key} > 0
      AND datetime >= (SELECT min("timestamp") FROM w)
),
d AS (SELECT DISTINCT k FROM aligned),
m AS (SELECT * FROM w WHERE k IS NULL OR k NOT IN (SELECT k FROM d))
"""


_W = _window()

_DEVICE = f"CASE WHEN raw_device IN {_NA} THEN NULL ELSE raw_device END"

SELECT_LOG_WINDOW = f"""
WITH {_W}
SELECT message_id, {_utc('"timestamp"')} AS "timestamp", source, stream_id, message FROM w
"""

EARLIEST_LOG_TIME = f"""
WITH {_W}
SELECT {_utc('min("timestamp")')} AS earliest, count(*) AS "rows" FROM w
"""

LIMIT_LOGS = f"""
WITH {_W}
SELECT {_utc('"timestamp"')} AS "timestamp", source, message FROM w
ORDER BY "timestamp" DESC NULLS LAST, source ASC NULLS LAST, message ASC NULLS LAST
LIMIT 1000 OFFSET 1000
"""

PREVIEW_LOGS = f"""
WITH {_W}
SELECT {_utc('"timestamp"')} AS "timestamp", source, message,
       {_field("payment_account_id")} AS payment_account_id, {_field("user_id")} AS user_id,
       {_field("unified_id")} AS unified_id, {_field("device_id")} AS device_id
FROM w
ORDER BY w."timestamp" DESC NULLS LAST, source ASC NULLS LAST, message ASC NULLS LAST
LIMIT 5
"""

PARSED_LOGS = f"""
SELECT message_id, {_utc('"timestamp"')} AS "timestamp", source,
       {_field("payment_account_id")} AS payment_account_id, {_field("user_id")} AS user_id,
       {_field("unified_id")} AS unified_id, {_field("device_id")} AS device_id
FROM log_messages
"""

TYPED_LOG_KEYS = f"""
SELECT message_id, raw_value, {_typed('raw_value')} AS payment_account_id
FROM (SELECT message_id, {_field("payment_account_id")} AS raw_value FROM log_messages)
"""

DELIVERED_EVENTS = f"""
SELECT {_utc('datetime')} AS datetime, payment_account_id
FROM warehouse_events
WHERE "date" >= DATE '2026-02-13' AND event = 'install_create' AND payment_account_id > 0
"""

ALIGN_TO_LOG_START = f"""
WITH {_W}
SELECT {_utc('datetime')} AS datetime, k AS payment_account_id FROM aligned
"""

LOOKBACK_DATE = f"""
SELECT run_id, {_utc('as_of - to_hours(hours)')} AS window_start,
       CAST({_utc('as_of - to_hours(hours)')} AS DATE) AS since_date
FROM check_runs
"""

MATCH_EVENTS = f"""
WITH {_W}
SELECT {_utc('w."timestamp"')} AS "timestamp", w.source, w.k AS payment_account_id, {_DEVICE} AS device_id,
       CASE WHEN a.k IS NULL THEN 'left_only' ELSE 'both' END AS _merge
FROM w LEFT JOIN aligned a ON w.k = a.k
"""

MISSING_EVENTS = f"""
WITH {_W}
SELECT {_utc('"timestamp"')} AS "timestamp", source, k AS payment_account_id, {_DEVICE} AS device_id FROM m
"""

LOSSES_BY_SOURCE = f"""
WITH {_W}
SELECT source, count(DISTINCT k) AS lost_accounts FROM m WHERE source IS NOT NULL GROUP BY source
"""

ACCOUNTS_BY_STATUS = f"""
WITH {_W}
SELECT CASE WHEN k IN (SELECT k FROM d) THEN 'both' ELSE 'left_only' END AS _merge,
       count(DISTINCT k) AS accounts
FROM w WHERE source = 'lg-n06'
GROUP BY 1
"""

STATUS_COUNTS_ALL_NODES = f"""
WITH {_W}
SELECT source, CASE WHEN k IN (SELECT k FROM d) THEN 'both' ELSE 'left_only' END AS _merge,
       count(DISTINCT k) AS accounts, count(*) AS "rows"
FROM w WHERE source IS NOT NULL
GROUP BY 1, 2
"""

LOSS_RATE_BY_SOURCE = f"""
WITH {_W},
logged AS (SELECT source, count(DISTINCT k) AS logged_accounts FROM w WHERE source IS NOT NULL GROUP BY source),
lost AS (SELECT source, count(DISTINCT k) AS lost_accounts FROM m WHERE source IS NOT NULL GROUP BY source)
SELECT source, logged_accounts, coalesce(lost_accounts, 0) AS lost_accounts,
       CASE WHEN logged_accounts > 0 THEN coalesce(lost_accounts, 0) / logged_accounts END AS loss_rate
FROM logged LEFT JOIN lost USING (source)
"""

RIGHT_ONLY_ACCOUNTS = f"""
WITH {_W}
SELECT k AS payment_account_id, {_utc('min(datetime)')} AS first_datetime,
       {_utc('max(datetime)')} AS last_datetime, count(*) AS "rows"
FROM aligned
WHERE k NOT IN (SELECT k FROM w WHERE k IS NOT NULL)
GROUP BY k
"""

DELIVERED_WITHOUT_LOG_BY_PLATFORM = f"""
WITH {_W},
al AS (
    SELECT payment_account_id AS k, platform
    FROM warehouse_events
    WHERE "date" >= CAST(timezone('UTC', TIMESTAMPTZ '2026-02-16 00:00:00+00' - INTERVAL 72 HOUR) AS DATE)
      AND event = 'install_create'
      AND payment_account_id > 0
      AND datetime >= (SELECT min("timestamp") FROM w)
)
SELECT platform, count(DISTINCT k) AS unlogged_accounts, count(*) AS unlogged_rows
FROM al WHERE k NOT IN (SELECT k FROM w WHERE k IS NOT NULL)
GROUP BY platform
"""

FULL_STATUS_BY_ACCOUNT = f"""
WITH {_W},
l AS (SELECT k, count(*) AS log_rows FROM w WHERE k IS NOT NULL GROUP BY k),
r AS (SELECT k, count(*) AS warehouse_rows FROM aligned GROUP BY k)
SELECT coalesce(l.k, r.k) AS payment_account_id,
       CASE WHEN l.k IS NOT NULL AND r.k IS NOT NULL THEN 'both'
            WHEN l.k IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS status,
       coalesce(log_rows, 0) AS log_rows, coalesce(warehouse_rows, 0) AS warehouse_rows
FROM l FULL OUTER JOIN r ON l.k = r.k
"""

CROSS_NODE_LOSSES = f"""
WITH {_W}
SELECT k AS payment_account_id, list_sort(list(DISTINCT source)) AS nodes,
       CAST(count(DISTINCT source) AS INTEGER) AS node_count
FROM m WHERE k IS NOT NULL AND source IS NOT NULL
GROUP BY k HAVING count(DISTINCT source) >= 2
"""

LOST_ACCOUNTS_DETAIL = f"""
WITH {_W}
SELECT k AS payment_account_id, {_utc('min("timestamp")')} AS first_logged,
       {_utc('max("timestamp")')} AS last_logged, count(*) AS log_rows,
       list_sort(coalesce(list(DISTINCT source) FILTER (WHERE source IS NOT NULL), []::VARCHAR[])) AS nodes,
       count(DISTINCT raw_device) AS devices
FROM m WHERE k IS NOT NULL
GROUP BY k
"""

TOP_LOST_ACCOUNTS = f"""
WITH {_W}
SELECT CAST(row_number() OVER (ORDER BY missing_rows DESC, payment_account_id) AS INTEGER) AS rank,
       payment_account_id, missing_rows
FROM (SELECT k AS payment_account_id, count(*) AS missing_rows FROM m WHERE k IS NOT NULL GROUP BY k)
ORDER BY rank LIMIT 20
"""

TOP_FANOUT_ACCOUNTS = f"""
WITH {_W},
r AS (SELECT k, count(*) AS warehouse_rows FROM aligned GROUP BY k),
l AS (SELECT k, count(*) AS log_rows FROM w WHERE k IS NOT NULL GROUP BY k),
f AS (SELECT r.k AS payment_account_id, coalesce(log_rows, 0) AS log_rows, warehouse_rows,
             coalesce(log_rows, 0) * warehouse_rows AS merged_rows
      FROM r LEFT JOIN l ON r.k = l.k)
SELECT CAST(row_number() OVER (ORDER BY merged_rows DESC, payment_account_id) AS INTEGER) AS rank, *
FROM f ORDER BY rank LIMIT 20
"""

MISSING_DEVICES_BY_SOURCE = f"""
WITH {_W}
SELECT source, count(*) AS missing_rows, count(DISTINCT k) AS lost_accounts,
       count(DISTINCT raw_device) AS lost_devices
FROM m WHERE source IS NOT NULL GROUP BY source
"""

LOSSES_BY_SOURCE_HOUR = f"""
WITH {_W}
SELECT source, {_utc("date_trunc('hour', \"timestamp\")")} AS hour,
       count(DISTINCT k) AS lost_accounts, count(*) AS missing_rows
FROM m WHERE source IS NOT NULL GROUP BY 1, 2
"""

RECONCILE_BY_USER_ID = f"""
WITH {_window(key="user_id")}
SELECT source, count(DISTINCT k) AS lost_users FROM m WHERE source IS NOT NULL GROUP BY source
"""

LOSSES_BY_STREAM = f"""
WITH {_window().replace("WHERE stream_id IN (SELECT stream_id FROM log_streams WHERE title = 'app install checks')", "WHERE TRUE")}
SELECT stream_id, source, count(DISTINCT k) AS lost_accounts FROM m WHERE source IS NOT NULL GROUP BY 1, 2
"""

LOSSES_BY_APP_VERSION = f"""
WITH {_W},
logged AS (SELECT DISTINCT k FROM w WHERE k IS NOT NULL),
lost AS (SELECT DISTINCT k FROM m WHERE k IS NOT NULL),
ranked AS (
    SELECT payment_account_id AS k, platform, app_version,
           row_number() OVER (PARTITION BY payment_account_id
                              ORDER BY datetime DESC NULLS LAST, inserted_at DESC NULLS LAST,
                                       platform DESC NULLS LAST, app_version DESC NULLS LAST) AS rn
    FROM warehouse_events WHERE payment_account_id > 0
),
latest AS (SELECT k, platform, app_version FROM ranked WHERE rn = 1)
SELECT platform, app_version, count(*) AS logged_accounts, count(lost.k) AS lost_accounts,
       count(lost.k) / count(*) AS loss_rate
FROM logged LEFT JOIN lost USING (k) LEFT JOIN latest USING (k)
GROUP BY ALL
"""

LOSSES_ROLLUP_BY_DATACENTER = f"""
WITH {_W},
placed AS (
    SELECT coalesce(n.datacenter, 'unknown') AS datacenter, m.source, m.k
    FROM m LEFT JOIN log_nodes n ON m.source = n.source
    WHERE m.source IS NOT NULL
)
SELECT datacenter, source, count(DISTINCT k) AS lost_accounts FROM placed GROUP BY ROLLUP (datacenter, source)
"""

KEY_QUALITY_BY_SOURCE = f"""
WITH {_W},
c AS (
    SELECT source, {_field("payment_account_id")} AS raw FROM w
)
SELECT source,
       CASE WHEN raw IS NULL THEN 'absent'
            WHEN raw IN {_NA} THEN 'na'
            WHEN {_typed('raw')} IS NULL THEN 'not_integer'
            WHEN {_typed('raw')} <= 0 THEN 'non_positive'
            ELSE 'valid' END AS class,
       count(*) AS "rows"
FROM c GROUP BY 1, 2
"""

LOGGED_VS_DELIVERED_BY_HOUR = f"""
WITH lg AS (
    SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS logged FROM log_messages
    WHERE stream_id IN (SELECT stream_id FROM log_streams WHERE title = '{_TITLE}')
      AND strpos(message, '{_PHRASE}') > 0
    GROUP BY 1
), dl AS (
    SELECT date_trunc('hour', datetime) AS hour, count(*) AS delivered FROM warehouse_events
    WHERE event = 'install_create' AND payment_account_id > 0
    GROUP BY 1
)
SELECT {_utc('coalesce(lg.hour, dl.hour)')} AS hour, coalesce(logged, 0) AS logged, coalesce(delivered, 0) AS delivered
FROM lg FULL OUTER JOIN dl ON lg.hour = dl.hour
"""

FIRST_DELIVERY_ASOF = f"""
WITH {_W},
x AS (
    SELECT w.message_id, w."timestamp", w.k,
           (SELECT min(a.datetime) FROM aligned a WHERE a.k = w.k AND a.datetime >= w."timestamp") AS delivered_at
    FROM w WHERE w.k IN (SELECT k FROM d)
)
SELECT message_id, {_utc('"timestamp"')} AS "timestamp", k AS payment_account_id,
       {_utc('delivered_at')} AS delivered_at,
       (epoch_us(delivered_at) - epoch_us("timestamp")) / 1000.0 AS delay_ms
FROM x
"""

NEAR_MISS_LOSSES = f"""
WITH {_W},
b AS (SELECT min("timestamp") AS bound FROM w),
lost AS (SELECT DISTINCT k FROM m WHERE k > 0),
cand AS (
    SELECT e.payment_account_id AS k, e.datetime, e."date", b.bound
    FROM warehouse_events e, b
    WHERE e.event = 'install_create' AND e.payment_account_id IN (SELECT k FROM lost)
),
per AS (
    SELECT k,
           max(datetime) FILTER (WHERE datetime >= bound - INTERVAL 60 SECOND AND datetime < bound
                                 AND "date" >= DATE '2026-02-13') AS before_t,
           min(datetime) FILTER (WHERE datetime >= bound AND "date" < DATE '2026-02-13') AS date_t
    FROM cand GROUP BY k
)
SELECT k AS payment_account_id,
       CASE WHEN before_t IS NOT NULL THEN 'before_alignment' ELSE 'date_filter' END AS reason,
       {_utc('coalesce(before_t, date_t)')} AS nearest
FROM per WHERE before_t IS NOT NULL OR date_t IS NOT NULL
"""

LOSSES_AS_KNOWN_AT = f"""
WITH {_W},
d_run AS (
    SELECT DISTINCT payment_account_id AS k FROM warehouse_events
    WHERE "date" >= DATE '2026-02-13' AND event = 'install_create' AND payment_account_id > 0
      AND datetime >= (SELECT min("timestamp") FROM w)
      AND inserted_at <= TIMESTAMPTZ '2026-02-16 00:00:00+00'
),
per AS (
    SELECT source,
           count(DISTINCT k) FILTER (WHERE k NOT IN (SELECT k FROM d_run)) AS lost_at_run,
           count(DISTINCT k) FILTER (WHERE k NOT IN (SELECT k FROM d)) AS lost_final
    FROM w WHERE source IS NOT NULL GROUP BY source
)
SELECT source, lost_at_run, lost_final, lost_at_run - lost_final AS recovered FROM per WHERE lost_at_run > 0
"""

DUPLICATE_LOG_MESSAGES = """
SELECT message_id, count(*) AS copies,
       count(DISTINCT ("timestamp", received_at, source, stream_id, level, message)) = 1 AS identical
FROM log_messages GROUP BY message_id HAVING count(*) > 1
"""

LATE_LOG_ROWS = f"""
SELECT source, CAST({_utc('"timestamp"')} AS DATE) AS day, count(*) AS "rows",
       count(*) FILTER (WHERE received_at - "timestamp" > INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (WHERE received_at < "timestamp") AS out_of_order
FROM log_messages GROUP BY 1, 2
"""

LOG_VOLUME_BY_MINUTE = f"""
SELECT source, {_utc("date_trunc('minute', \"timestamp\")")} AS minute, count(*) AS messages,
       count(*) FILTER (WHERE strpos(message, '{_PHRASE}') > 0) AS phrase_messages
FROM log_messages GROUP BY 1, 2
"""

LOG_GAP_DETECTION = f"""
WITH t AS (SELECT DISTINCT source, "timestamp" FROM log_messages WHERE source IS NOT NULL),
g AS (SELECT source, "timestamp" AS gap_start,
             lead("timestamp") OVER (PARTITION BY source ORDER BY "timestamp") AS gap_end FROM t)
SELECT source, {_utc('gap_start')} AS gap_start, {_utc('gap_end')} AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM g WHERE gap_end IS NOT NULL AND gap_end - gap_start > INTERVAL 15 MINUTE
"""

MESSAGE_KEY_INVENTORY = f"""
WITH r AS (SELECT row_number() OVER () AS rid, message FROM log_messages),
t AS (SELECT rid, unnest(regexp_split_to_array(message, '[{_SEP}]+')) AS tok FROM r),
p AS (SELECT rid, split_part(tok, '=', 1) AS key, length(tok) = length(split_part(tok, '=', 1)) + 1 AS empty
      FROM t WHERE strpos(tok, '=') > 0),
per AS (SELECT key, rid, count(*) AS n, count(*) FILTER (WHERE empty) AS e FROM p GROUP BY key, rid)
SELECT key, count(*) AS "rows", sum(n)::BIGINT AS occurrences, count(*) FILTER (WHERE n > 1) AS repeated_rows,
       sum(e)::BIGINT AS empty_values
FROM per GROUP BY key
"""

UNKNOWN_STREAMS_AND_SOURCES = """
SELECT 'stream' AS kind, stream_id AS value, count(*) AS "rows" FROM log_messages
WHERE stream_id NOT IN (SELECT stream_id FROM log_streams) GROUP BY stream_id
UNION ALL
SELECT 'source', source, count(*) FROM log_messages
WHERE source IS NOT NULL AND source NOT IN (SELECT source FROM log_nodes) GROUP BY source
"""

WAREHOUSE_DUPLICATE_ROWS = f"""
SELECT "date", {_utc('datetime')} AS datetime, event, payment_account_id, user_id, unified_id, device_id,
       platform, app_version, {_utc('inserted_at')} AS inserted_at, count(*) AS copies
FROM warehouse_events GROUP BY ALL HAVING count(*) > 1
"""

WAREHOUSE_DATE_MISMATCH = f"""
SELECT "date", CAST({_utc('datetime')} AS DATE) AS event_date, event, count(*) AS "rows",
       count(DISTINCT payment_account_id) AS accounts
FROM warehouse_events WHERE "date" <> CAST({_utc('datetime')} AS DATE) GROUP BY 1, 2, 3
"""

LATE_INSERTED_ROWS = f"""
SELECT event, CAST({_utc('datetime')} AS DATE) AS event_date, count(*) AS "rows",
       count(*) FILTER (WHERE inserted_at - datetime > INTERVAL 1 HOUR) AS late_rows,
       max(epoch_us(inserted_at) - epoch_us(datetime)) / 1e6 AS max_lag_seconds
FROM warehouse_events GROUP BY 1, 2
"""

EVENT_VOLUME_BY_HOUR = f"""
SELECT {_utc("date_trunc('hour', datetime)")} AS hour, event, count(*) AS "rows",
       count(DISTINCT payment_account_id) FILTER (WHERE payment_account_id > 0) AS accounts
FROM warehouse_events GROUP BY 1, 2
"""

DELIVERED_ACCOUNTS_BY_DAY = """
SELECT "date", platform, count(*) AS installs, count(DISTINCT payment_account_id) AS accounts,
       count(DISTINCT device_id) AS devices
FROM warehouse_events WHERE event = 'install_create' AND payment_account_id > 0
GROUP BY 1, 2
"""

DEVICE_ACCOUNT_CONFLICTS = """
SELECT device_id, count(DISTINCT payment_account_id) AS accounts, count(*) AS "rows"
FROM warehouse_events WHERE device_id IS NOT NULL AND payment_account_id > 0
GROUP BY device_id HAVING count(DISTINCT payment_account_id) >= 2
"""

TOP_WAREHOUSE_ACCOUNTS = """
WITH per AS (SELECT payment_account_id, count(*) AS "rows" FROM warehouse_events
             WHERE payment_account_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY "rows" DESC, payment_account_id) AS INTEGER) AS rank,
       payment_account_id, "rows", "rows" / (SELECT count(*) FROM warehouse_events) AS share
FROM per ORDER BY rank LIMIT 10
"""


def _many_windows_ctes(windows: str, window_cols: str, bound_date: str) -> str:
    """CTEs over a table of windows ``ws(<window_cols>, start_t, end_t)``: tagged rows ``t`` and ``lost`` rows."""
    return f"""
ws AS ({windows}),
r AS (
    SELECT "timestamp", source, {_typed(_field("payment_account_id"))} AS k FROM log_messages
    WHERE stream_id IN (SELECT stream_id FROM log_streams WHERE title = '{_TITLE}')
      AND strpos(message, '{_PHRASE}') > 0
),
t AS (SELECT ws.*, r.* FROM ws JOIN r ON r."timestamp" BETWEEN ws.start_t AND ws.end_t),
b AS (SELECT {window_cols}, min("timestamp") AS bound FROM t GROUP BY {window_cols}),
lost AS (
    SELECT t.* FROM t JOIN b USING ({window_cols})
    WHERE t.k IS NULL OR NOT EXISTS (
        SELECT 1 FROM warehouse_events e
        WHERE e.payment_account_id = t.k AND e.event = 'install_create' AND e.payment_account_id > 0
          AND e."date" >= {bound_date} AND e.datetime >= b.bound)
)
"""


def _many_windows(windows: str, window_cols: str, bound_date: str, out_cols: str) -> str:
    """Losses per window for a table of windows ``ws(<window_cols>, start_t, end_t)``."""
    return f"""
WITH {_many_windows_ctes(windows, window_cols, bound_date)}
SELECT {out_cols}, source, count(DISTINCT k) AS lost_accounts FROM lost WHERE source IS NOT NULL
GROUP BY ALL
"""


SLIDING_WINDOW_LOSSES = _many_windows(
    "SELECT as_of, as_of - INTERVAL 24 HOUR AS start_t, as_of AS end_t FROM (SELECT unnest(generate_series("
    "TIMESTAMPTZ '2026-02-02 00:00:00+00', TIMESTAMPTZ '2026-03-01 00:00:00+00', INTERVAL 1 HOUR)) AS as_of)",
    "as_of", "CAST(timezone('UTC', t.start_t) AS DATE)", f"{_utc('as_of')} AS as_of",
)

LOOKBACK_SENSITIVITY = _many_windows(
    "SELECT CAST(h AS INTEGER) AS hours, TIMESTAMPTZ '2026-02-20 12:00:00+00' - to_hours(h) AS start_t, "
    "TIMESTAMPTZ '2026-02-20 12:00:00+00' AS end_t FROM (SELECT unnest([6, 12, 24, 48, 72, 168]) AS h)",
    "hours", "CAST(timezone('UTC', t.start_t) AS DATE)", "hours",
)

RECONCILE_DAILY_PARTITIONS = _many_windows(
    "SELECT CAST(timezone('UTC', d) AS DATE) AS day, d AS start_t, d + INTERVAL 1 DAY AS end_t "
    "FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-01 00:00:00+00', "
    "TIMESTAMPTZ '2026-03-01 00:00:00+00', INTERVAL 1 DAY)) AS d)",
    "day", "t.day", "day",
)

_DAYS = (
    "SELECT CAST(timezone('UTC', d) AS DATE) AS day, d AS start_t, d + INTERVAL 1 DAY AS end_t "
    "FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-01 00:00:00+00', "
    "TIMESTAMPTZ '2026-02-28 00:00:00+00', INTERVAL 1 DAY)) AS d)"
)

LOSS_RATE_BY_SOURCE_DAY = f"""
WITH {_many_windows_ctes(_DAYS, "day", "t.day")},
logged AS (SELECT day, source, count(DISTINCT k) AS logged_accounts FROM t WHERE source IS NOT NULL GROUP BY 1, 2),
lost_n AS (SELECT day, source, count(DISTINCT k) AS lost_accounts FROM lost WHERE source IS NOT NULL GROUP BY 1, 2)
SELECT day, source, logged_accounts, coalesce(lost_accounts, 0) AS lost_accounts,
       CASE WHEN logged_accounts > 0 THEN coalesce(lost_accounts, 0) / logged_accounts END AS loss_rate
FROM logged LEFT JOIN lost_n USING (day, source)
"""

# Runs of consecutive UTC days of February 2026 in which a node lost at least
# 10% of the accounts it logged, out of at least 10 logged accounts.
LOSS_STREAKS_BY_SOURCE = f"""
WITH {_many_windows_ctes(
    "SELECT CAST(timezone('UTC', d) AS DATE) AS day, d AS start_t, d + INTERVAL 1 DAY AS end_t "
    "FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-01 00:00:00+00', "
    "TIMESTAMPTZ '2026-02-28 00:00:00+00', INTERVAL 1 DAY)) AS d)",
    "day, start_t", "t.day")},
logged AS (SELECT day, start_t, source, count(DISTINCT k) AS logged_accounts FROM t WHERE source IS NOT NULL
           GROUP BY ALL),
lost_n AS (SELECT day, source, count(DISTINCT k) AS lost_accounts FROM lost WHERE source IS NOT NULL GROUP BY ALL),
rates AS (
    SELECT day, start_t, source, logged_accounts, coalesce(lost_accounts, 0) AS lost_accounts,
           coalesce(lost_accounts, 0) / logged_accounts AS loss_rate
    FROM logged LEFT JOIN lost_n USING (day, source)
),
runs AS (
    SELECT *, date_diff('day', DATE '2000-01-01', day)
              - row_number() OVER (PARTITION BY source ORDER BY day) AS run
    FROM rates WHERE logged_accounts >= 10 AND loss_rate >= 0.1
)
SELECT source, {_utc("min(start_t)")} AS streak_start, {_utc("max(start_t) + INTERVAL 1 DAY")} AS streak_end,
       count(*) AS days, sum(logged_accounts) AS logged_account_days, sum(lost_accounts) AS lost_account_days,
       max(loss_rate) AS max_loss_rate
FROM runs GROUP BY source, run
"""

_RUN_LOST = f"""
runs_w AS (
    SELECT c.run_id, c.as_of, c.hours, c.event, c.max_rows, l."timestamp", l.source, l.message,
           {_typed(_field("payment_account_id", "l.message"))} AS k
    FROM check_runs c JOIN log_messages l
      ON list_contains(c.stream_ids, l.stream_id)
     AND strpos(l.message, c.phrase) > 0
     AND l."timestamp" BETWEEN c.as_of - to_hours(c.hours) AND c.as_of
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY "timestamp" DESC NULLS LAST,
                                 source ASC NULLS LAST, message ASC NULLS LAST) AS rn
    FROM runs_w
),
capped AS (SELECT * FROM ranked WHERE max_rows IS NULL OR rn <= max_rows),
bounds AS (SELECT run_id, min("timestamp") AS bound FROM capped GROUP BY run_id),
run_missing AS (
    SELECT c.* FROM capped c JOIN bounds USING (run_id)
    WHERE c.k IS NULL OR NOT EXISTS (
        SELECT 1 FROM warehouse_events e
        WHERE e.payment_account_id = c.k AND e.event = c.event AND e.payment_account_id > 0
          AND e."date" >= CAST(timezone('UTC', c.as_of - to_hours(c.hours)) AS DATE)
          AND e.datetime >= bounds.bound)
)
"""

RECONCILE_SCHEDULED_RUNS = f"""
WITH {_RUN_LOST}
SELECT run_id, source, count(DISTINCT k) AS lost_accounts FROM run_missing WHERE source IS NOT NULL GROUP BY 1, 2
"""

LOST_ACCOUNT_LEDGER = f"""
WITH {_RUN_LOST},
lost AS (
    SELECT DISTINCT run_id, as_of, k FROM run_missing
    WHERE k IS NOT NULL AND run_id IN (SELECT run_id FROM check_runs WHERE hours = 24 AND max_rows IS NULL)
)
SELECT k AS payment_account_id, {_utc('min(as_of)')} AS first_lost_as_of, {_utc('max(as_of)')} AS last_lost_as_of,
       count(*) AS runs_lost,
       k IN (SELECT payment_account_id FROM warehouse_events
             WHERE event = 'install_create' AND payment_account_id IS NOT NULL) AS delivered_ever
FROM lost GROUP BY k
"""

DELIVERED_ACCOUNTS_UPSERT = f"""
SELECT payment_account_id, {_utc('min(datetime)')} AS first_datetime, {_utc('max(datetime)')} AS last_datetime,
       count(*) AS installs
FROM (SELECT DISTINCT * FROM warehouse_events WHERE event = 'install_create' AND payment_account_id > 0)
GROUP BY payment_account_id
"""

def _na_null(c: str) -> str:
    return f"CASE WHEN {c} IN {_NA} THEN NULL ELSE {c} END"


PARSED_CSV_SCAN = f"""
WITH p AS (
    SELECT "timestamp", source, message,
           {_field("payment_account_id")} AS a, {_field("user_id")} AS u,
           {_field("unified_id")} AS f, {_field("device_id")} AS v
    FROM log_messages
)
SELECT {_utc('"timestamp"')} AS "timestamp", {_na_null("source")} AS source, {_na_null("message")} AS message,
       {_typed(_na_null("a"))} AS payment_account_id, {_na_null("u")} AS user_id,
       {_na_null("f")} AS unified_id, {_na_null("v")} AS device_id
FROM p
"""

REPORT_CSV_SINKS = f"""
WITH {_W}
SELECT 'raw' AS report, count(*) AS "rows" FROM w
UNION ALL SELECT 'parsed', count(*) FROM w
UNION ALL SELECT 'merged', count(*) FROM w LEFT JOIN aligned a ON w.k = a.k
UNION ALL SELECT 'missing', count(*) FROM m
"""

STREAM_PHRASE_VOLUME_BY_WINDOW = f"""
SELECT {_utc("time_bucket(INTERVAL 10 MINUTE, \"timestamp\", TIMESTAMPTZ '1970-01-01 00:00:00+00')")} AS window_start,
       source, count(*) AS messages, count(DISTINCT {_typed(_field("payment_account_id"))}) AS accounts
FROM log_messages
WHERE stream_id IN (SELECT stream_id FROM log_streams WHERE title = '{_TITLE}')
  AND strpos(message, '{_PHRASE}') > 0
GROUP BY 1, 2
"""

def _na_null(raw: str) -> str:
    return f"CASE WHEN {raw} NOT IN {_NA} THEN {raw} END"


_INSTALLS = f"""
installs AS (
    SELECT message_id, "timestamp", source,
           {_typed(_field("payment_account_id"))} AS payment_account_id,
           {_typed(_field("user_id"))} AS user_id,
           {_na_null(_field("unified_id"))} AS unified_id,
           {_na_null(_field("device_id"))} AS device_id
    FROM log_messages
    WHERE stream_id IN (SELECT stream_id FROM log_streams WHERE title = '{_TITLE}')
      AND strpos(message, '{_PHRASE}') > 0
)"""

BACKFILL_LOST_INSTALLS = f"""
WITH {_INSTALLS}
SELECT DISTINCT CAST({_utc('"timestamp"')} AS DATE) AS "date", {_utc('"timestamp"')} AS datetime,
       'install_create' AS event, payment_account_id, user_id, unified_id, device_id
FROM installs
WHERE payment_account_id > 0
  AND payment_account_id NOT IN (
      SELECT payment_account_id FROM warehouse_events WHERE event = 'install_create' AND payment_account_id > 0)
"""

STREAM_UNDELIVERED_INSTALLS = f"""
WITH {_INSTALLS}
SELECT DISTINCT message_id, {_utc('"timestamp"')} AS "timestamp", source, payment_account_id
FROM installs i
WHERE NOT EXISTS (
    SELECT 1 FROM warehouse_events w
    WHERE w.event = 'install_create' AND w.payment_account_id > 0 AND w.payment_account_id = i.payment_account_id
      AND w.datetime BETWEEN i."timestamp" - INTERVAL 24 HOUR AND i."timestamp" + INTERVAL 24 HOUR)
"""

RECOVER_WAREHOUSE_ACCOUNTS = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM warehouse_events),
broken AS (SELECT * FROM numbered WHERE payment_account_id IS NULL OR payment_account_id <= 0),
valid AS (SELECT DISTINCT payment_account_id, user_id, unified_id, device_id FROM warehouse_events WHERE payment_account_id > 0),
links AS (
    SELECT n, v.payment_account_id FROM broken b JOIN valid v ON b.user_id = v.user_id AND b.user_id > 0
    UNION SELECT n, v.payment_account_id FROM broken b JOIN valid v ON b.unified_id = v.unified_id AND b.unified_id <> ''
    UNION SELECT n, v.payment_account_id FROM broken b JOIN valid v ON b.device_id = v.device_id AND b.device_id <> ''
),
found AS (SELECT n, count(*) AS candidates, min(payment_account_id) AS account FROM links GROUP BY n)
SELECT "date", {_utc("datetime")} AS datetime, event, user_id, unified_id, device_id,
       coalesce(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN account END AS payment_account_id
FROM broken LEFT JOIN found USING (n)
"""

LOSSES_BY_DATE_RANGE = f"""
WITH {_INSTALLS},
days AS (SELECT CAST(unnest(range(DATE '2026-02-01', DATE '2026-03-02', INTERVAL 1 DAY)) AS DATE) AS d),
ranges AS (SELECT a.d AS first_day, b.d AS last_day FROM days a JOIN days b ON a.d <= b.d),
w AS (
    SELECT first_day, last_day, {_utc('"timestamp"')} AS ts, source, payment_account_id AS k
    FROM ranges JOIN (SELECT DISTINCT "timestamp", source, payment_account_id FROM installs)
      ON {_utc('"timestamp"')} BETWEEN first_day AND last_day + INTERVAL 1 DAY
),
bounds AS (SELECT first_day, last_day, min(ts) AS bound FROM w GROUP BY ALL),
pairs AS (SELECT DISTINCT first_day, last_day, source, k FROM w WHERE source IS NOT NULL),
delivered AS (
    SELECT payment_account_id AS a, "date", max({_utc("datetime")}) AS latest FROM warehouse_events
    WHERE event = 'install_create' AND payment_account_id > 0 GROUP BY ALL
),
marked AS (
    SELECT p.*, EXISTS (SELECT 1 FROM delivered WHERE a = k AND "date" >= first_day AND latest >= bound) AS arrived
    FROM pairs p JOIN bounds USING (first_day, last_day)
)
SELECT first_day, last_day, source, count(k) AS logged_accounts, count(CASE WHEN NOT arrived THEN k END) AS lost_accounts
FROM marked GROUP BY ALL
"""

REPAIR_WAREHOUSE_EVENTS = f"""
SELECT CAST({_utc("datetime")} AS DATE) AS "date", {_utc("datetime")} AS datetime, event, payment_account_id, user_id,
       unified_id, device_id, platform, app_version, {_utc("min(w.inserted_at)")} AS inserted_at
FROM warehouse_events w
GROUP BY w.datetime, event, payment_account_id, user_id, unified_id, device_id, platform, app_version
"""

_ARRIVED_DEVICES = """
arrived_devices AS (
    SELECT device_id FROM warehouse_events
    WHERE "date" >= DATE '2026-02-13' AND event = 'install_create' AND device_id IS NOT NULL
      AND datetime >= (SELECT min("timestamp") FROM w)
)"""

RECONCILE_BY_DEVICE_ID = f"""
WITH {_W}, {_ARRIVED_DEVICES},
devices AS (SELECT source, {_DEVICE} AS device FROM w)
SELECT source, count(DISTINCT device) AS lost_devices
FROM devices
WHERE source IS NOT NULL AND (device IS NULL OR device NOT IN (SELECT device_id FROM arrived_devices))
GROUP BY source
"""

EXPLAIN_LOSSES = f"""
WITH {_W}, {_ARRIVED_DEVICES},
explained AS (
    SELECT source, k, CASE
        WHEN k > 0 AND k IN (SELECT payment_account_id FROM warehouse_events
                             WHERE event = 'install_create' AND payment_account_id IS NOT NULL) THEN 'delivered_outside_bounds'
        WHEN {_DEVICE} IN (SELECT device_id FROM arrived_devices) THEN 'delivered_by_device'
        WHEN k > 0 THEN 'never_delivered'
        ELSE 'unreadable_account' END AS cause
    FROM m
)
SELECT source, cause, count(*) AS missing_rows, count(DISTINCT k) AS accounts FROM explained GROUP BY source, cause
"""

LOG_PATTERNS_BY_LOSS = f"""
WITH {_INSTALLS},
tokens AS (
    SELECT message_id, source, date_trunc('hour', {_utc('"timestamp"')}) AS hour,
           list_filter(string_split_regex(regexp_extract(message, '^[^\\n\\r]*'), '[{_SEP}]+'), lambda x: x <> '') AS words
    FROM log_messages WHERE source IS NOT NULL
),
seen AS (
    SELECT message_id, source, hour, array_to_string(list_transform(words, lambda x: CASE
        WHEN contains(x, '=') THEN split_part(x, '=', 1) || '=' WHEN regexp_matches(x, '[0-9]') THEN '#' ELSE x END), ' ') AS pattern
    FROM tokens
),
checked AS (
    SELECT DISTINCT message_id, "timestamp", source, payment_account_id, EXISTS (
        SELECT 1 FROM warehouse_events w
        WHERE w.event = 'install_create' AND w.payment_account_id = i.payment_account_id
          AND w.datetime BETWEEN i."timestamp" - INTERVAL 24 HOUR AND i."timestamp" + INTERVAL 24 HOUR) AS delivered
    FROM installs i WHERE payment_account_id > 0 AND source IS NOT NULL
),
node_hours AS (
    SELECT source, date_trunc('hour', {_utc('"timestamp"')}) AS hour, count(*) AS installs, count_if(NOT delivered) AS lost
    FROM checked GROUP BY ALL
),
totals AS (
    SELECT pattern, count(*) AS node_hours, CAST(coalesce(sum(installs), 0) AS BIGINT) AS installs,
           CAST(coalesce(sum(lost), 0) AS BIGINT) AS lost_installs
    FROM (SELECT DISTINCT pattern, source, hour FROM seen) LEFT JOIN node_hours USING (source, hour) GROUP BY pattern
)
SELECT pattern, messages, node_hours, installs, lost_installs, CASE WHEN installs > 0 THEN lost_installs / installs END AS loss_rate
FROM totals JOIN (SELECT pattern, count(DISTINCT message_id) AS messages FROM seen GROUP BY pattern) USING (pattern)
"""

# Report name -> reference SQL.
BY_REPORT = {
    "select_log_window": SELECT_LOG_WINDOW,
    "earliest_log_time": EARLIEST_LOG_TIME,
    "limit_logs": LIMIT_LOGS,
    "preview_logs": PREVIEW_LOGS,
    "parsed_logs": PARSED_LOGS,
    "typed_log_keys": TYPED_LOG_KEYS,
    "parsed_csv_scan": PARSED_CSV_SCAN,
    "report_csv_sinks": REPORT_CSV_SINKS,
    "stream_phrase_volume_by_window": STREAM_PHRASE_VOLUME_BY_WINDOW,
    "delivered_events": DELIVERED_EVENTS,
    "warehouse_scan": DELIVERED_EVENTS,
    "align_to_log_start": ALIGN_TO_LOG_START,
    "lookback_date": LOOKBACK_DATE,
    "match_events": MATCH_EVENTS,
    "missing_events": MISSING_EVENTS,
    "losses_by_source": LOSSES_BY_SOURCE,
    "reconcile_losses": LOSSES_BY_SOURCE,
    "stream_losses_by_source": LOSSES_BY_SOURCE,
    "accounts_by_status": ACCOUNTS_BY_STATUS,
    "status_counts_all_nodes": STATUS_COUNTS_ALL_NODES,
    "loss_rate_by_source": LOSS_RATE_BY_SOURCE,
    "right_only_accounts": RIGHT_ONLY_ACCOUNTS,
    "full_status_by_account": FULL_STATUS_BY_ACCOUNT,
    "cross_node_losses": CROSS_NODE_LOSSES,
    "lost_accounts_detail": LOST_ACCOUNTS_DETAIL,
    "top_lost_accounts": TOP_LOST_ACCOUNTS,
    "top_fanout_accounts": TOP_FANOUT_ACCOUNTS,
    "missing_devices_by_source": MISSING_DEVICES_BY_SOURCE,
    "losses_by_source_hour": LOSSES_BY_SOURCE_HOUR,
    "reconcile_by_user_id": RECONCILE_BY_USER_ID,
    "losses_by_stream": LOSSES_BY_STREAM,
    "losses_by_app_version": LOSSES_BY_APP_VERSION,
    "delivered_without_log_by_platform": DELIVERED_WITHOUT_LOG_BY_PLATFORM,
    "losses_rollup_by_datacenter": LOSSES_ROLLUP_BY_DATACENTER,
    "key_quality_by_source": KEY_QUALITY_BY_SOURCE,
    "logged_vs_delivered_by_hour": LOGGED_VS_DELIVERED_BY_HOUR,
    "first_delivery_asof": FIRST_DELIVERY_ASOF,
    "near_miss_losses": NEAR_MISS_LOSSES,
    "losses_as_known_at": LOSSES_AS_KNOWN_AT,
    "duplicate_log_messages": DUPLICATE_LOG_MESSAGES,
    "late_log_rows": LATE_LOG_ROWS,
    "log_volume_by_minute": LOG_VOLUME_BY_MINUTE,
    "log_gap_detection": LOG_GAP_DETECTION,
    "message_key_inventory": MESSAGE_KEY_INVENTORY,
    "unknown_streams_and_sources": UNKNOWN_STREAMS_AND_SOURCES,
    "warehouse_duplicate_rows": WAREHOUSE_DUPLICATE_ROWS,
    "warehouse_date_mismatch": WAREHOUSE_DATE_MISMATCH,
    "late_inserted_rows": LATE_INSERTED_ROWS,
    "event_volume_by_hour": EVENT_VOLUME_BY_HOUR,
    "delivered_accounts_by_day": DELIVERED_ACCOUNTS_BY_DAY,
    "device_account_conflicts": DEVICE_ACCOUNT_CONFLICTS,
    "top_warehouse_accounts": TOP_WAREHOUSE_ACCOUNTS,
    "sliding_window_losses": SLIDING_WINDOW_LOSSES,
    "lookback_sensitivity": LOOKBACK_SENSITIVITY,
    "reconcile_daily_partitions": RECONCILE_DAILY_PARTITIONS,
    "loss_rate_by_source_day": LOSS_RATE_BY_SOURCE_DAY,
    "loss_streaks_by_source": LOSS_STREAKS_BY_SOURCE,
    "reconcile_scheduled_runs": RECONCILE_SCHEDULED_RUNS,
    "lost_account_ledger": LOST_ACCOUNT_LEDGER,
    "delivered_accounts_upsert": DELIVERED_ACCOUNTS_UPSERT,
    "losses_by_date_range": LOSSES_BY_DATE_RANGE,
    "backfill_lost_installs": BACKFILL_LOST_INSTALLS,
    "recover_warehouse_accounts": RECOVER_WAREHOUSE_ACCOUNTS,
    "stream_undelivered_installs": STREAM_UNDELIVERED_INSTALLS,
    "repair_warehouse_events": REPAIR_WAREHOUSE_EVENTS,
    "reconcile_by_device_id": RECONCILE_BY_DEVICE_ID,
    "explain_losses": EXPLAIN_LOSSES,
    "log_patterns_by_loss": LOG_PATTERNS_BY_LOSS,
}
