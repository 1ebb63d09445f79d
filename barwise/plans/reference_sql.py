"""Reference SQL (DuckDB) of the jobs in :mod:`barwise.plans.jobs`.

Each constant states in plain SQL what the job of the same name returns over
the landed tables, registered as views under their table names. Tests run
both and compare. The statements are written for clarity, not speed: they
use whole-ticker windows and cross joins that the Spark jobs avoid.
"""

from __future__ import annotations

from barwise.functions.exprs import PRICE_COLUMNS
from barwise.functions.sqltext import sql_nan_null, sql_round2
from barwise.operators.anomalies import DETECTOR_FRAME_SQL, FIND_ANOMALIES_SQL, anomalies_sql_over
from barwise.operators.clean import CLEAN_BARS_SQL
from barwise.operators.features import BUILD_FEATURES_SQL, INDICATORS_SQL

AS_OF = "TIMESTAMP '2026-01-02 12:00:00'"
FRESH_AFTER = "TIMESTAMP '2026-01-01 12:00:00'"

_DOUBLES = (*PRICE_COLUMNS,)
_PRESENT = " AND ".join(
    [f"{c} IS NOT NULL" for c in ("seq", "ticker", '"timestamp"', "volume", "landed_at")]
    + [f"{p} IS NOT NULL AND NOT isnan({p})" for p in _DOUBLES]
)

DROP_MISSING_SQL = f"SELECT * FROM price_bars WHERE {_PRESENT}"

DEDUP_BARS_SQL = """
SELECT * FROM price_bars
QUALIFY row_number() OVER (PARTITION BY ticker, "timestamp" ORDER BY seq) = 1"""

FILTER_PRICE_BOUNDS_SQL = "SELECT * FROM price_bars WHERE " + " AND ".join(
    f"{p} IS NOT NULL AND NOT isnan({p}) AND {p} >= 0 AND {p} <= 10000" for p in PRICE_COLUMNS
)

REPAIR_HIGH_LOW_SQL = """
SELECT * REPLACE (
  CASE WHEN high < low AND NOT isnan(high) AND NOT isnan(low) THEN low ELSE high END AS high,
  CASE WHEN high < low AND NOT isnan(high) AND NOT isnan(low) THEN high ELSE low END AS low)
FROM price_bars"""

CAP_VOLUME_SQL = """
SELECT seq, ticker, "timestamp",
       CASE WHEN sd > 0 AND volume > m + 3 * sd THEN m + 3 * sd ELSE CAST(volume AS DOUBLE) END AS volume
FROM (SELECT *, avg(volume) OVER (PARTITION BY ticker) AS m,
                stddev_samp(volume) OVER (PARTITION BY ticker) AS sd FROM price_bars)"""

ROUND_PRICES_SQL = "SELECT seq, " + ", ".join(
    f"CASE WHEN isnan({p}) THEN NULL WHEN isinf({p}) THEN {p} ELSE {sql_round2(p)} END AS {p}" for p in PRICE_COLUMNS
) + " FROM price_bars"

DROP_FUTURE_BARS_SQL = f'SELECT * FROM price_bars WHERE "timestamp" IS NOT NULL AND "timestamp" <= {AS_OF}'

SELECT_SYMBOLS_SQL = "SELECT * FROM price_bars WHERE ticker IN (SELECT symbol FROM tracked_symbols)"

INGEST_PROFILE_SQL = f"""
WITH b AS (SELECT *, {sql_nan_null("close")} AS c FROM price_bars)
SELECT 'ticker' AS level, ticker, count(*) AS rows, min(c) AS min_close, max(c) AS max_close,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM b GROUP BY ticker
UNION ALL
SELECT 'total', NULL, count(*), min(c), max(c), min("timestamp"), max("timestamp") FROM b"""

LATE_BAR_AUDIT_SQL = """
WITH b AS (SELECT * FROM price_bars WHERE ticker IS NOT NULL AND "timestamp" IS NOT NULL),
r AS (SELECT *,
        max("timestamp") OVER (PARTITION BY ticker ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before,
        row_number() OVER (PARTITION BY ticker, "timestamp" ORDER BY seq) AS k
      FROM b)
SELECT ticker, count(*) AS rows, count(*) FILTER (WHERE k > 1) AS redeliveries,
       count(*) FILTER (WHERE "timestamp" < latest_before) AS late_rows,
       max(epoch_us(landed_at) - epoch_us("timestamp")) / 3.6e9 AS max_delay_hours
FROM r GROUP BY ticker"""

CLEANING_AUDIT_SQL = f"""
WITH s0 AS (SELECT * REPLACE ({", ".join(f"{sql_nan_null(p)} AS {p}" for p in PRICE_COLUMNS)}) FROM price_bars),
s1 AS (SELECT * FROM s0 WHERE ticker IS NOT NULL AND "timestamp" IS NOT NULL AND volume IS NOT NULL
       AND {" AND ".join(f"{p} IS NOT NULL" for p in PRICE_COLUMNS)}),
s2 AS (SELECT * FROM s1 QUALIFY row_number() OVER (PARTITION BY ticker, "timestamp" ORDER BY seq) = 1),
s3 AS (SELECT * FROM s2 WHERE {" AND ".join(f"{p} >= 0 AND {p} <= 10000" for p in PRICE_COLUMNS)}),
s5 AS (SELECT *, avg(volume) OVER (PARTITION BY ticker) AS vm, stddev_samp(volume) OVER (PARTITION BY ticker) AS vs
       FROM s3)
SELECT (SELECT count(*) FROM price_bars) AS input_rows,
       (SELECT {" + ".join(
           [f"count(*) FILTER (WHERE {c} IS NULL)" for c in ("seq", "ticker", '"timestamp"', "volume", "landed_at")]
           + [f"count(*) FILTER (WHERE {p} IS NULL OR isnan({p}))" for p in PRICE_COLUMNS]
       )} FROM price_bars) AS missing_cells,
       (SELECT count(*) FROM price_bars) - (SELECT count(*) FROM s1) AS missing_rows,
       (SELECT count(*) FROM s1) - (SELECT count(*) FROM s2) AS duplicate_rows,
       (SELECT count(*) FROM s2) - (SELECT count(*) FROM s3) AS out_of_bounds_rows,
       (SELECT count(*) FROM s3 WHERE high < low) AS inverted_rows,
       (SELECT count(*) FROM s5 WHERE vs > 0 AND volume > vm + 3 * vs) AS capped_rows,
       (SELECT count(*) FROM s3) AS output_rows,
       (SELECT count(*) FROM price_bars) - (SELECT count(*) FROM s3) AS removed_rows"""


def _indicator_columns(*cols: str) -> str:
    return f"SELECT ticker, \"timestamp\", {', '.join(cols)} FROM ({INDICATORS_SQL})"


DAILY_RETURNS_SQL = _indicator_columns("close", "daily_return", "log_return")
RUNNING_VWAP_SQL = _indicator_columns("typical_price", "vwap")
PERIOD_RETURNS_SQL = _indicator_columns("returns_5d", "returns_20d")
ROLLING_VOLATILITY_SQL = _indicator_columns("volatility_5d", "volatility_20d")
VWAP_PREMIUM_SQL = _indicator_columns("vwap", "vwap_premium")
VOLUME_MOVING_AVERAGES_SQL = _indicator_columns("volume_ma_5", "volume_ma_20", "volume_ratio")
HIGH_LOW_RANGE_SQL = _indicator_columns("high_low_range")
ROLLING_HIGH_LOW_POSITION_SQL = _indicator_columns("high_5d", "low_5d", "price_position")
CALENDAR_FEATURES_SQL = _indicator_columns("day_of_week", "month")

VWAP_DIVERGENCE_RANKING_SQL = f"""
SELECT ticker, "timestamp", close, vwap, vwap_premium, abs(vwap_premium) AS severity
FROM ({INDICATORS_SQL}) WHERE abs(vwap_premium) > 2
ORDER BY severity DESC, ticker, "timestamp\""""

PRICE_ZSCORES_SQL = f"""
SELECT ticker, "timestamp", close, price_ma_20, price_std_20, z_score FROM ({DETECTOR_FRAME_SQL})"""

PRICE_SPIKES_SQL = f"""
SELECT ticker, "timestamp", z_score, 'Price Spike' AS anomaly_type, abs(z_score) AS severity
FROM ({DETECTOR_FRAME_SQL}) WHERE abs(z_score) > 3"""

VOLUME_SHOCKS_SQL = f"""
SELECT ticker, "timestamp", volume, vm20 AS volume_ma_20, vr20 AS volume_ratio,
       'Volume Shock' AS anomaly_type, vr20 AS severity
FROM ({DETECTOR_FRAME_SQL}) WHERE vr20 > 5"""

VWAP_DIVERGENCES_SQL = f"""
SELECT ticker, "timestamp", vwap, vwap_premium, 'VWAP Divergence' AS anomaly_type, abs(vwap_premium) AS severity
FROM ({DETECTOR_FRAME_SQL}) WHERE vwap IS NOT NULL AND abs(vwap_premium) > 2"""

ALERT_TYPE_DISTRIBUTION_SQL = f"""
SELECT anomaly_type, count(*) AS alerts, count(*) * 100.0 / sum(count(*)) OVER () AS percent
FROM ({FIND_ANOMALIES_SQL}) GROUP BY anomaly_type"""

ALERT_PRIORITY_SUMMARY_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE priority = 'HIGH') AS high,
       count(*) FILTER (WHERE priority = 'MEDIUM') AS medium, count(*) FILTER (WHERE priority = 'LOW') AS low
FROM ({FIND_ANOMALIES_SQL})"""

TOP_TICKERS_BY_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, ticker) AS INTEGER) AS rank, ticker, rows
FROM (SELECT ticker, count(*) AS rows FROM ({BUILD_FEATURES_SQL}) GROUP BY ticker)
ORDER BY rows DESC, ticker LIMIT 3"""

PRICE_TREND_WITH_ALERTS_SQL = f"""
WITH f AS ({BUILD_FEATURES_SQL}), a AS ({FIND_ANOMALIES_SQL}),
top AS (SELECT ticker FROM (SELECT ticker, count(*) AS n FROM f GROUP BY ticker) ORDER BY n DESC, ticker LIMIT 3)
SELECT f.ticker, f."timestamp", f.close, a.anomaly_type, a.severity
FROM f LEFT JOIN a ON f.ticker = a.ticker AND f."timestamp" = a."timestamp"
WHERE f.ticker IN (SELECT ticker FROM top)"""


def _histogram_sql(value: str) -> str:
    return f"""
WITH x AS (SELECT {value} AS x FROM ({BUILD_FEATURES_SQL}) WHERE isfinite({value})),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM x),
b AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 50)) AS BIGINT) + 1, 50) AS bin FROM x CROSS JOIN s),
c AS (SELECT bin, count(*) AS rows FROM b GROUP BY bin),
axis AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT axis.bin, lo + (axis.bin - 1) * ((hi - lo) / 50) AS lower, lo + axis.bin * ((hi - lo) / 50) AS upper,
       coalesce(c.rows, 0) AS rows
FROM axis CROSS JOIN s LEFT JOIN c ON axis.bin = c.bin WHERE lo IS NOT NULL"""


VWAP_PREMIUM_HISTOGRAM_SQL = _histogram_sql("vwap_premium")
RETURNS_HISTOGRAM_SQL = _histogram_sql("daily_return * 100")


def _density_sql(measure: str, value: str) -> str:
    return f"""
SELECT '{measure}' AS measure, point, lo + (point - 1) * ((hi - lo) / 199) AS x,
       (hi - lo) / 50 / (sd * pow(n, -0.2))
         * sum(exp(-0.5 * pow(((lo + (point - 1) * ((hi - lo) / 199)) - v) / (sd * pow(n, -0.2)), 2))
               / sqrt(2 * pi())) AS density
FROM (SELECT {value} AS v FROM ({BUILD_FEATURES_SQL}) WHERE isfinite({value})) x
CROSS JOIN (SELECT count(*) AS n, stddev_samp({value}) AS sd, min({value}) AS lo, max({value}) AS hi
            FROM ({BUILD_FEATURES_SQL}) WHERE isfinite({value})) s
CROSS JOIN (SELECT CAST(range AS INTEGER) AS point FROM range(1, 201)) g
WHERE n >= 2 AND sd > 0
GROUP BY point, lo, hi, sd, n"""


DENSITY_CURVE_SQL = _density_sql("vwap_premium", "vwap_premium") + " UNION ALL " + _density_sql(
    "daily_return", "daily_return * 100"
)

RETURN_STATS_SQL = f"""
SELECT count(*) AS rows,
       CASE WHEN isnan(avg(daily_return * 100)) THEN NULL ELSE avg(daily_return * 100) END AS mean_return_pct,
       CASE WHEN isnan(stddev_samp(daily_return * 100)) THEN NULL ELSE stddev_samp(daily_return * 100) END
         AS std_return_pct
FROM ({BUILD_FEATURES_SQL})"""

VOLATILITY_BY_TICKER_SQL = f"""
SELECT ticker, avg(volatility_20d) AS avg_volatility_20d FROM ({BUILD_FEATURES_SQL})
GROUP BY ticker ORDER BY avg_volatility_20d, ticker"""

TICKER_SERIES_SQL = f"""
SELECT ticker, "timestamp", close AS value FROM ({BUILD_FEATURES_SQL}) ORDER BY ticker, "timestamp\""""

RUN_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM price_bars) AS raw_rows,
       (SELECT count(*) FROM ({CLEAN_BARS_SQL})) AS clean_rows,
       (SELECT count(*) FROM ({BUILD_FEATURES_SQL})) AS featured_rows,
       (SELECT count(*) FROM ({FIND_ANOMALIES_SQL})) AS alert_rows,
       27 AS featured_columns, 33 AS alert_columns"""

LOAD_DAILY_TRADES_SQL = f"""
SELECT * REPLACE (strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp") FROM ({BUILD_FEATURES_SQL})"""

APPEND_ALERT_LOG_SQL = f"""
SELECT * REPLACE (strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp") FROM ({FIND_ANOMALIES_SQL})"""

INCREMENTAL_REFRESH_SQL = f"""
SELECT * FROM ({FIND_ANOMALIES_SQL})
WHERE ticker IN (SELECT ticker FROM price_bars WHERE landed_at > TIMESTAMP '2025-12-01 00:00:00')"""

CUTOFF = "TIMESTAMP '2025-12-01 00:00:00'"
_TOUCHED = f"(SELECT DISTINCT ticker FROM price_bars WHERE landed_at > {CUTOFF} AND ticker IS NOT NULL)"
ALERT_CHANGES_SQL = f"""
WITH o AS (SELECT ticker, "timestamp", anomaly_type, severity
           FROM ({anomalies_sql_over(f"(SELECT * FROM price_bars WHERE landed_at <= {CUTOFF})")})
           WHERE ticker IN {_TOUCHED}),
n AS (SELECT ticker, "timestamp", anomaly_type, severity FROM ({FIND_ANOMALIES_SQL}) WHERE ticker IN {_TOUCHED})
SELECT coalesce(o.ticker, n.ticker) AS ticker, coalesce(o."timestamp", n."timestamp") AS "timestamp",
       CASE WHEN o.ticker IS NULL THEN 'appeared' WHEN n.ticker IS NULL THEN 'disappeared' ELSE 'retyped' END
           AS change,
       o.anomaly_type AS old_type, n.anomaly_type AS new_type, o.severity AS old_severity, n.severity AS new_severity
FROM o FULL JOIN n ON o.ticker = n.ticker AND o."timestamp" = n."timestamp"
WHERE o.ticker IS NULL OR n.ticker IS NULL OR o.anomaly_type <> n.anomaly_type"""

# --- vendor replies -----------------------------------------------------------

_STATUS = """
CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unreadable'
     WHEN list_contains(json_keys(body), 'Error Message') THEN 'error'
     WHEN list_contains(json_keys(body), 'Note') THEN 'rate_limited'
     WHEN NOT list_contains(json_keys(body), 'Time Series (Daily)') THEN 'unexpected'
     ELSE 'ok' END"""

CLASSIFY_PAYLOADS_SQL = f"SELECT symbol, output_size, fetched_at, {_STATUS} AS status FROM vendor_responses"

_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "adj_close": "5. adjusted close",
    "volume": "6. volume",
    "dividend": "7. dividend amount",
}

def _flat_sql(source: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT ON (symbol, output_size, fetched_at) * FROM {source}),
ok AS (SELECT * FROM r WHERE {_STATUS} = 'ok'),
k AS (SELECT symbol, output_size, fetched_at, body,
             unnest(json_keys(body, '$."Time Series (Daily)"')) AS date_key FROM ok)
SELECT symbol, output_size, fetched_at, date_key,
       CASE WHEN regexp_matches(date_key, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN CAST(try_strptime(date_key, '%Y-%m-%d') AS TIMESTAMP) END AS "timestamp",
       {", ".join(
           f"json_extract_string(body, '$.\"Time Series (Daily)\".\"' || date_key || '\".\"{field}\"') AS {name}_text"
           for name, field in _FIELDS.items()
       )}
FROM k"""


_FLAT = _flat_sql("vendor_responses")

FLATTEN_PAYLOADS_SQL = f"""
SELECT symbol, fetched_at, date_key, "timestamp", {", ".join(f"{n}_text" for n in _FIELDS)} FROM ({_FLAT})"""


def _num(text: str) -> str:
    return f"TRY_CAST(nullif(regexp_replace({text}, '[^0-9.]', '', 'g'), '') AS DOUBLE)"


def _parsed_sql(source: str) -> str:
    return f"""
SELECT symbol, output_size, fetched_at, date_key, "timestamp",
       {", ".join(f"{_num(f'{p}_text')} AS {p}" for p in PRICE_COLUMNS)},
       TRY_CAST(trunc({_num("volume_text")}) AS BIGINT) AS volume,
       bool_or(adj_close_text IS NOT NULL) OVER (PARTITION BY symbol, output_size, fetched_at) AS carries_adj,
       count(*) FILTER (WHERE "timestamp" IS NULL OR TRY_CAST(trunc({_num("volume_text")}) AS BIGINT) IS NULL)
         OVER (PARTITION BY symbol, output_size, fetched_at) AS bad
FROM ({_flat_sql(source)})"""


_PARSED = _parsed_sql("vendor_responses")

PARSE_PRICE_STRINGS_SQL = f"""
SELECT symbol, fetched_at, date_key, "timestamp", {", ".join(PRICE_COLUMNS)}, volume FROM ({_PARSED})"""

NORMALIZE_BARS_SQL = f"""
SELECT symbol AS ticker, "timestamp", {", ".join(PRICE_COLUMNS)}, volume, fetched_at FROM ({_PARSED})"""

REJECT_BAD_PAYLOADS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (symbol, output_size, fetched_at) * FROM vendor_responses),
ok AS (SELECT symbol, output_size, fetched_at FROM r WHERE {_STATUS} = 'ok'),
e AS (SELECT symbol, output_size, fetched_at, count(*) AS entries,
             count(*) FILTER (WHERE "timestamp" IS NULL OR volume IS NULL) AS bad_entries
      FROM ({_PARSED}) GROUP BY ALL)
SELECT ok.symbol, ok.output_size, ok.fetched_at, coalesce(entries, 0) AS entries,
       coalesce(bad_entries, 0) AS bad_entries, coalesce(entries, 0) > 0 AND coalesce(bad_entries, 0) = 0 AS accepted
FROM ok LEFT JOIN e USING (symbol, output_size, fetched_at)"""

def _kept_sql(source: str) -> str:
    return f"""
SELECT symbol AS ticker, "timestamp", {", ".join(f"{sql_round2(p)} AS {p}" for p in PRICE_COLUMNS)},
       volume, fetched_at, output_size
FROM ({_parsed_sql(source)})
WHERE bad = 0 AND {" AND ".join(f"{p} IS NOT NULL AND {p} > 0 AND {p} < 10000" for p in ("open", "high", "low", "close"))}
  AND (NOT carries_adj OR (adj_close IS NOT NULL AND adj_close > 0 AND adj_close < 10000))"""


_KEPT = _kept_sql("vendor_responses")

FILTER_INGEST_PRICES_SQL = f"""
SELECT ticker, "timestamp", {", ".join(PRICE_COLUMNS)}, volume, fetched_at FROM ({_KEPT})"""

def _snapshot_key_sql(symbol: str, size: str) -> str:
    return f"md5({symbol} || '_[(''output_size'', ''' || {size} || ''')]')"


VENDOR_INGEST_SQL = f"""
WITH sym AS (SELECT DISTINCT symbol FROM tracked_symbols WHERE symbol IS NOT NULL),
fresh AS (SELECT * FROM snapshot_bars WHERE output_size = 'compact' AND fetched_at > {FRESH_AFTER}),
newest AS (SELECT symbol, max(fetched_at) AS fetched_at FROM fresh GROUP BY symbol),
snap AS (SELECT f.symbol AS ticker, f."timestamp", {", ".join(f"f.{p}" for p in PRICE_COLUMNS)}, f.volume
         FROM fresh f JOIN newest n ON f.symbol = n.symbol AND f.fetched_at = n.fetched_at
         WHERE f.symbol IN (SELECT symbol FROM sym)),
need AS (SELECT symbol FROM sym WHERE symbol NOT IN (SELECT symbol FROM newest)),
landed AS (SELECT * FROM vendor_responses WHERE output_size = 'compact' AND fetched_at <= {AS_OF}),
latest AS (SELECT symbol, max(fetched_at) AS fetched_at FROM landed GROUP BY symbol),
chosen AS (SELECT l.* FROM landed l JOIN latest t ON l.symbol = t.symbol AND l.fetched_at = t.fetched_at
           WHERE l.symbol IN (SELECT symbol FROM need)),
bars AS (SELECT ticker, "timestamp", {", ".join(PRICE_COLUMNS)}, volume FROM snap
         UNION ALL
         SELECT ticker, "timestamp", {", ".join(PRICE_COLUMNS)}, volume FROM ({_kept_sql("chosen")}))
SELECT * FROM bars WHERE "timestamp" <= {AS_OF}"""

SNAPSHOT_PUT_SQL = f"""
WITH replies AS (SELECT DISTINCT ON (symbol, output_size, fetched_at) * FROM vendor_responses),
latest AS (SELECT symbol, output_size, max(fetched_at) AS fetched_at FROM replies GROUP BY ALL),
facts AS (SELECT symbol, output_size, fetched_at, {_STATUS} AS status FROM replies),
bad AS (SELECT symbol, output_size, fetched_at, max(bad) AS bad FROM ({_PARSED}) GROUP BY ALL),
usable AS (SELECT l.symbol, l.output_size, l.fetched_at, {_snapshot_key_sql("l.symbol", "l.output_size")} AS snapshot_key
           FROM latest l JOIN facts f USING (symbol, output_size, fetched_at)
           LEFT JOIN bad b USING (symbol, output_size, fetched_at)
           WHERE f.status = 'ok' AND coalesce(b.bad, 0) = 0),
stored AS (SELECT snapshot_key, max(fetched_at) AS stored_at FROM snapshot_bars GROUP BY snapshot_key),
winners AS (SELECT u.* FROM usable u LEFT JOIN stored s USING (snapshot_key)
            WHERE s.stored_at IS NULL OR u.fetched_at > s.stored_at),
new_rows AS (SELECT w.snapshot_key, k.ticker AS symbol, k.output_size, k.fetched_at, k."timestamp",
                    {", ".join(f"k.{p}" for p in PRICE_COLUMNS)}, k.volume
             FROM ({_KEPT}) k JOIN winners w
               ON k.ticker = w.symbol AND k.output_size = w.output_size AND k.fetched_at = w.fetched_at)
SELECT snapshot_key, symbol, output_size, fetched_at, "timestamp", {", ".join(PRICE_COLUMNS)}, volume
FROM snapshot_bars WHERE snapshot_key NOT IN (SELECT snapshot_key FROM winners)
UNION ALL
SELECT * FROM new_rows"""

# --- snapshot store -------------------------------------------------------------

FRESH_SNAPSHOTS_SQL = f"SELECT * FROM snapshot_bars WHERE fetched_at > {FRESH_AFTER}"

SYMBOLS_TO_REFRESH_SQL = f"""
WITH s AS (SELECT DISTINCT symbol FROM tracked_symbols WHERE symbol IS NOT NULL),
c AS (SELECT symbol, max(fetched_at) AS latest FROM snapshot_bars WHERE output_size = 'compact' GROUP BY symbol)
SELECT s.symbol, CASE WHEN latest IS NULL THEN 'absent' ELSE 'expired' END AS reason
FROM s LEFT JOIN c USING (symbol) WHERE latest IS NULL OR latest <= {FRESH_AFTER}"""

SNAPSHOT_STATS_SQL = """
SELECT 'symbol' AS level, symbol, CAST(1 AS BIGINT) AS symbols, count(DISTINCT snapshot_key) AS snapshots,
       count(*) AS bar_rows
FROM snapshot_bars GROUP BY symbol
UNION ALL
SELECT 'total', NULL, count(DISTINCT symbol), count(DISTINCT snapshot_key), count(*) FROM snapshot_bars"""

SNAPSHOT_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT symbol FROM tracked_symbols WHERE symbol IS NOT NULL),
k AS (SELECT snapshot_key, symbol, output_size, max(fetched_at) AS fetched_at,
             min(CAST("timestamp" AS DATE)) AS first_date, max(CAST("timestamp" AS DATE)) AS last_date,
             count(*) AS bar_rows, count(DISTINCT CAST("timestamp" AS DATE)) AS bar_dates,
             count(DISTINCT CASE WHEN isodow("timestamp") <= 5 THEN CAST("timestamp" AS DATE) END) AS weekday_dates
      FROM snapshot_bars GROUP BY snapshot_key, symbol, output_size),
d AS (SELECT snapshot_key, unnest(generate_series(CAST(first_date AS TIMESTAMP), CAST(last_date AS TIMESTAMP),
             INTERVAL 1 DAY)) AS day FROM k WHERE first_date IS NOT NULL),
w AS (SELECT snapshot_key, count(*) FILTER (WHERE isodow(day) <= 5) AS weekdays_spanned FROM d GROUP BY snapshot_key)
SELECT s.symbol, k.output_size, k.snapshot_key, k.fetched_at, k.first_date, k.last_date,
       coalesce(k.bar_rows, 0) AS bar_rows, coalesce(k.bar_dates, 0) AS bar_dates, w.weekdays_spanned,
       w.weekdays_spanned - k.weekday_dates AS missing_weekdays,
       CASE WHEN k.output_size = 'compact' THEN 100 END AS promised_bars,
       coalesce(k.bar_dates, 0) < CASE WHEN k.output_size = 'compact' THEN 100 END AS short_of_promise
FROM s LEFT JOIN k USING (symbol) LEFT JOIN w USING (snapshot_key)"""

# --- CSV lines --------------------------------------------------------------------

_DATE_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"
_DECIMAL_RE = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER_RE = "^[+-]?[0-9]+$"


def _field(name: str) -> str:
    return f"CASE WHEN list_position(names, '{name}') > 0 THEN fields[list_position(names, '{name}')] END"


def _missing(t: str) -> str:
    return f"({t} IS NULL OR {t} = '' OR lower({t}) = 'nan')"


_SCAN = f"""
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM csv_lines),
h AS (SELECT file_name, t AS header FROM l WHERE line_no = 1),
b AS (SELECT l.*, string_split(h.header, ',') AS names, string_split(l.t, ',') AS fields
      FROM l JOIN h USING (file_name) WHERE l.line_no > 1 AND l.t <> '' AND l.t <> h.header),
v AS (SELECT *, {", ".join(f"{_field(n)} AS {n}_t" for n in ("timestamp", "ticker", *PRICE_COLUMNS, "volume"))}
      FROM b),
p AS (SELECT *,
        CASE WHEN NOT {_missing("timestamp_t")} AND regexp_matches(timestamp_t, '{_DATE_RE}')
             THEN CAST(try_strptime(left(timestamp_t, 10), '%Y-%m-%d') AS TIMESTAMP) END AS ts,
        CASE WHEN NOT {_missing("ticker_t")} THEN ticker_t END AS tk,
        {", ".join(
            f"CASE WHEN NOT {_missing(f'{p}_t')} AND regexp_matches({p}_t, '{_DECIMAL_RE}') "
            f"THEN TRY_CAST({p}_t AS DOUBLE) END AS {p}_v"
            for p in PRICE_COLUMNS
        )},
        CASE WHEN NOT {_missing("volume_t")} AND regexp_matches(volume_t, '{_INTEGER_RE}')
             THEN TRY_CAST(volume_t AS BIGINT) END AS vol
      FROM v),
g AS (SELECT *, len(fields) = len(names)
        AND {" AND ".join(f"list_position(names, '{n}') > 0" for n in ("timestamp", "ticker", "open", "high", "low", "close", "volume"))}
        AND ({_missing("timestamp_t")} OR ts IS NOT NULL)
        AND {" AND ".join(f"({_missing(f'{p}_t')} OR {p}_v IS NOT NULL)" for p in PRICE_COLUMNS)}
        AND ({_missing("volume_t")} OR vol IS NOT NULL) AS good,
        list_contains(names, 'adj_close') AS has_adj
      FROM p)"""

SCAN_CSV_BARS_SQL = f"""{_SCAN}
SELECT file_name, line_no, tk AS ticker, ts AS "timestamp", {", ".join(f"{p}_v AS {p}" for p in PRICE_COLUMNS)},
       vol AS volume
FROM g WHERE good"""

_CSV_SOURCE = f"""({_SCAN}
SELECT file_name, line_no, tk AS ticker, ts AS "timestamp", {", ".join(f"{p}_v AS {p}" for p in PRICE_COLUMNS)},
       vol AS volume, has_adj FROM g WHERE good)"""


def _clean_sql_text(source: str, order: str, part: str, adj_required: str) -> str:
    prices = ", ".join(f"{sql_nan_null(p)} AS {p}" for p in PRICE_COLUMNS)
    present = " AND ".join(f"{c} IS NOT NULL" for c in ("ticker", '"timestamp"', "open", "high", "low", "close", "volume"))
    bounded = " AND ".join(f"{p} >= 0 AND {p} <= 10000" for p in ("open", "high", "low", "close"))
    rounded = ", ".join(f"{sql_round2(p)} AS {p}" for p in PRICE_COLUMNS)
    return f"""
    WITH s0 AS (SELECT * REPLACE ({prices}) FROM {source}),
    s1 AS (SELECT * FROM s0 WHERE {present} AND (adj_close IS NOT NULL OR NOT ({adj_required}))),
    s2 AS (SELECT * FROM s1 QUALIFY row_number() OVER (PARTITION BY {part}, "timestamp" ORDER BY {order}) = 1),
    s3 AS (SELECT * FROM s2 WHERE {bounded} AND (adj_close IS NULL OR (adj_close >= 0 AND adj_close <= 10000))),
    s4 AS (SELECT * REPLACE (CASE WHEN high < low THEN low ELSE high END AS high,
                             CASE WHEN high < low THEN high ELSE low END AS low) FROM s3),
    s5 AS (SELECT *, avg(volume) OVER (PARTITION BY {part}) AS vm,
                     stddev_samp(volume) OVER (PARTITION BY {part}) AS vs FROM s4)
    SELECT {part}, "timestamp", {rounded},
           CASE WHEN vs > 0 AND volume > vm + 3 * vs THEN vm + 3 * vs ELSE CAST(volume AS DOUBLE) END AS volume,
           true AS is_clean
    FROM s5"""


CSV_CLEAN_FILES_SQL = _clean_sql_text(_CSV_SOURCE, "file_name, line_no", "ticker", "has_adj")

CHUNKED_CLEAN_SQL = _clean_sql_text(
    f"""(SELECT *, CAST(floor((row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1) / 100000) AS BIGINT)
           AS chunk FROM {_CSV_SOURCE})""",
    "line_no",
    "file_name, chunk, ticker",
    "has_adj",
)

_UNION = f"""(
SELECT ticker, "timestamp", {", ".join(PRICE_COLUMNS)}, volume, 'landed' AS source,
       0 AS r, seq, NULL AS file_name, NULL AS line_no, NULL AS fetched_at FROM price_bars
UNION ALL
SELECT ticker, "timestamp", {", ".join(PRICE_COLUMNS)}, volume, 'csv', 1, NULL, file_name, line_no, NULL
FROM {_CSV_SOURCE}
UNION ALL
SELECT symbol, "timestamp", {", ".join(PRICE_COLUMNS)}, volume, 'snapshot', 2, NULL, NULL, NULL, fetched_at
FROM snapshot_bars)"""

UNION_BAR_SOURCES_SQL = f'SELECT ticker, "timestamp", {", ".join(PRICE_COLUMNS)}, volume, source FROM {_UNION}'

UNION_THEN_CLEAN_SQL = _clean_sql_text(_UNION, "r, seq, file_name, line_no, fetched_at DESC", "ticker", "true")

__all__ = [name for name in dir() if name.endswith("_SQL")]
