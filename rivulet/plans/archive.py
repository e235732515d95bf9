"""Batch jobs over an archived landing log.

An archived landing log is a folder with one Parquet table per feed
(`quote_lines.parquet`, `tick_lines.parquet`, ...), each holding the delivered lines
with their file, line number and arrival time.  These jobs need exact line positions
or arrival times, or audit what the streaming jobs set aside, so they read the log
directly.  Each takes `(spark, log_dir)`.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.quarantine import quarantine
from rivulet.operators.records import QUOTES, TICKS, TRADES, purchase_records
from rivulet.plans import baskets, intake, market, quotes, reporting, revenue, spend, ticks, trades, words
from rivulet.session import job_folder
from rivulet.sources.landing import landing_log


def _log(spark: SparkSession, log_dir: str, feed: str) -> DataFrame:
    return landing_log(spark, posixpath.join(log_dir, f"{feed}.parquet"))


def quote_parse(spark: SparkSession, log_dir: str) -> DataFrame:
    """Typed quotes from every valid quote line."""
    return quotes.quote_parse(_log(spark, log_dir, "quote_lines"))


def quote_rejects(spark: SparkSession, log_dir: str) -> DataFrame:
    """Quote lines that do not parse, with their file, written to a quarantine table."""
    return quarantine(quotes.quote_rejects(_log(spark, log_dir, "quote_lines")), job_folder(spark, "quote_rejects"))


def quote_late_rows(spark: SparkSession, log_dir: str) -> DataFrame:
    """Quotes that the windowed mean's 2 s watermark refuses."""
    return quotes.late_quotes(_log(spark, log_dir, "quote_lines"))


def tick_parse(spark: SparkSession, log_dir: str) -> DataFrame:
    """Typed ticks from every valid tick line."""
    return ticks.tick_parse(_log(spark, log_dir, "tick_lines"))


def ingested_tick_parse(spark: SparkSession, log_dir: str) -> DataFrame:
    """Typed ticks with their line's arrival time as ingestion time."""
    return ticks.ingested_tick_parse(_log(spark, log_dir, "tick_lines"))


def tick_csv_late_rows(spark: SparkSession, log_dir: str) -> DataFrame:
    """CSV tick rows that the 500 ms watermark refuses."""
    return ticks.csv_late_rows(_log(spark, log_dir, "tick_csv"))


def trade_rejects(spark: SparkSession, log_dir: str) -> DataFrame:
    """Trade lines that do not parse, with their file, written to a quarantine table."""
    return quarantine(trades.trade_rejects(_log(spark, log_dir, "trade_lines")), job_folder(spark, "trade_rejects"))


def trade_rejects_by_reason(spark: SparkSession, log_dir: str) -> DataFrame:
    """Trade lines of the exchange and the desk that do not parse, each with the rule it breaks."""
    lines = _log(spark, log_dir, "trade_lines").unionByName(_log(spark, log_dir, "desk_trade_lines"))
    rejects = trades.with_reject_reason(trades.trade_rejects(lines))
    return quarantine(rejects, job_folder(spark, "trade_rejects_by_reason"))


def trades_with_quote(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every trade with the quote in force for its instrument when it was made."""
    return trades.with_quote(_log(spark, log_dir, "trade_lines"), _log(spark, log_dir, "quote_lines"))


def tick_price_bars(spark: SparkSession, log_dir: str) -> DataFrame:
    """Open, high, low and close per symbol and 10 s window, for price charts."""
    return ticks.price_bars(_log(spark, log_dir, "tick_lines"))


def feed_intake_audit(spark: SparkSession, log_dir: str) -> DataFrame:
    """Lines accepted and set aside per delivered market file, and the file it repeats."""
    layouts = {"quote_lines": QUOTES, "tick_lines": TICKS, "trade_lines": TRADES}
    feeds = {feed: (_log(spark, log_dir, feed), layout) for feed, layout in layouts.items()}
    return intake.audit(feeds, job_folder(spark, "feed_intake_audit"))


def purchase_amount_rejects(spark: SparkSession, log_dir: str) -> DataFrame:
    """Purchase lines whose amount is missing or not a number."""
    return spend.amount_rejects(_log(spark, log_dir, "purchase_csv"))


def also_bought(spark: SparkSession, log_dir: str) -> DataFrame:
    """For every item, the ten others that most of its customers bought too."""
    return baskets.also_bought(purchase_records(_log(spark, log_dir, "purchase_csv")))


def customer_revenue_ranking(spark: SparkSession, log_dir: str) -> DataFrame:
    """Known customers by what they paid in web shop and tills, with the share of revenue."""
    channels = [_log(spark, log_dir, feed) for feed in ("purchase_csv", "till_csv")]
    return revenue.ranking(channels, _log(spark, log_dir, "buyer_csv"))


def market_event_history(spark: SparkSession, log_dir: str, work: str | None = None) -> DataFrame:
    """All five market feeds as one typed history; an existing `work` folder gets the new files."""
    layouts = {"quote_lines": QUOTES, "tick_lines": TICKS, "tick_csv": None, "trade_lines": TRADES, "desk_trade_lines": TRADES}
    feeds = {feed: (_log(spark, log_dir, feed), layout) for feed, layout in layouts.items()}
    return market.load_history(feeds, work or job_folder(spark, "market_event_history"))


def market_index(spark: SparkSession, log_dir: str) -> DataFrame:
    """One index figure per minute for the whole market."""
    return market.minute_index(_log(spark, log_dir, "quote_lines"))


def staff_reporting_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """The head of each person's reporting line, the levels up to them, and the person's team."""
    return reporting.reporting_lines(_log(spark, log_dir, "employee_json"), job_folder(spark, "staff_reporting_lines"))


def word_tokens(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every token occurrence of the text feed."""
    return words.word_tokens(_log(spark, log_dir, "word_lines"))


def word_tokens_with_arrival(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every token occurrence with its line's arrival time."""
    return words.word_tokens_with_arrival(_log(spark, log_dir, "word_lines"))


# DuckDB SQL stating what each job above returns, over the feed tables registered as
# views under their names.  Tests compare the jobs with it.

# Field rules in SQL: an epoch-milliseconds integer, a decimal field and its number.
SQL_EPOCH_MS = r"^-?[0-9]{1,15}$"
SQL_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
SQL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

QUOTE_PARSE_SQL = rf"""
WITH q AS (SELECT string_split(value, ',') AS f FROM quote_lines)
SELECT f[1] AS id,
       TRY_CAST(regexp_extract(f[2], '{SQL_NUMBER}', 0) AS DOUBLE) AS price,
       make_timestamp(TRY_CAST(f[3] AS BIGINT) * 1000) AS "timeStamp"
FROM q
WHERE len(f) >= 3 AND regexp_matches(f[2], '{SQL_DECIMAL}') AND regexp_matches(f[3], '{SQL_EPOCH_MS}')
"""

QUOTE_REJECTS_SQL = rf"""
WITH q AS (SELECT file_name, value, string_split(value, ',') AS f FROM quote_lines)
SELECT file_name, value FROM q
WHERE NOT (len(f) >= 3 AND coalesce(regexp_matches(f[2], '{SQL_DECIMAL}'), false)
           AND coalesce(regexp_matches(f[3], '{SQL_EPOCH_MS}'), false))
"""

QUOTE_LATE_ROWS_SQL = rf"""
WITH files AS (
  SELECT file_name, row_number() OVER (ORDER BY arrived_at, file_name) - 1 AS batch
  FROM (SELECT DISTINCT file_name, arrived_at FROM quote_lines)
), q AS (SELECT file_name, string_split(value, ',') AS f FROM quote_lines),
v AS (
  SELECT batch, f[1] AS id, TRY_CAST(regexp_extract(f[2], '{SQL_NUMBER}', 0) AS DOUBLE) AS price,
         TRY_CAST(f[3] AS BIGINT) AS ms
  FROM q JOIN files USING (file_name)
  WHERE len(f) >= 3 AND regexp_matches(f[2], '{SQL_DECIMAL}') AND regexp_matches(f[3], '{SQL_EPOCH_MS}')
), bm AS (SELECT batch, max(ms) AS mx FROM v GROUP BY batch),
th AS (SELECT b.batch, (SELECT max(mx) FROM bm x WHERE x.batch <= b.batch - 2) AS m2 FROM bm b)
SELECT batch, id, price, make_timestamp(ms * 1000) AS "timeStamp"
FROM v JOIN th USING (batch)
WHERE m2 IS NOT NULL AND (ms // 10000) * 10000 + 10000 <= m2 - 2000
"""

TICK_PARSE_SQL = rf"""
WITH t AS (SELECT string_split(value, ',') AS f FROM tick_lines)
SELECT make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS "time", f[2] AS symbol,
       TRY_CAST(regexp_extract(f[3], '{SQL_NUMBER}', 0) AS DOUBLE) AS value
FROM t
WHERE len(f) >= 3 AND regexp_matches(f[1], '{SQL_EPOCH_MS}') AND regexp_matches(f[3], '{SQL_DECIMAL}')
"""

INGESTED_TICK_PARSE_SQL = rf"""
WITH t AS (SELECT arrived_at, string_split(value, ',') AS f FROM tick_lines)
SELECT make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS "eventTime",
       timezone('UTC', arrived_at) AS "ingestionTime", f[2] AS symbol,
       TRY_CAST(regexp_extract(f[3], '{SQL_NUMBER}', 0) AS DOUBLE) AS value
FROM t
WHERE len(f) >= 3 AND regexp_matches(f[1], '{SQL_EPOCH_MS}') AND regexp_matches(f[3], '{SQL_DECIMAL}')
"""

TICK_CSV_LATE_ROWS_SQL = rf"""
WITH files AS (
  SELECT file_name, row_number() OVER (ORDER BY arrived_at, file_name) - 1 AS batch
  FROM (SELECT DISTINCT file_name, arrived_at FROM tick_csv)
), t AS (SELECT file_name, string_split(value, ',') AS f FROM tick_csv),
v AS (
  SELECT batch, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS "time", f[2] AS symbol,
         TRY_CAST(regexp_extract(f[3], '{SQL_NUMBER}', 0) AS DOUBLE) AS value
  FROM t JOIN files USING (file_name)
  WHERE len(f) >= 3 AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
        AND regexp_matches(f[3], '{SQL_DECIMAL}')
), w AS (SELECT *, epoch_us("time") // 1000 AS ms FROM v),
bm AS (SELECT batch, max(ms) AS mx FROM w GROUP BY batch),
th AS (SELECT b.batch, (SELECT max(mx) FROM bm x WHERE x.batch <= b.batch - 2) AS m2 FROM bm b)
SELECT batch, "time", symbol, value
FROM w JOIN th USING (batch)
WHERE m2 IS NOT NULL AND (ms // 10000) * 10000 + 10000 <= m2 - 500
"""

TRADE_REJECTS_SQL = rf"""
WITH t AS (SELECT file_name, value, string_split(value, ' ') AS f FROM trade_lines)
SELECT file_name, value FROM t
WHERE NOT (len(f) >= 3 AND coalesce(regexp_matches(f[1], '{SQL_EPOCH_MS}'), false)
           AND coalesce(regexp_matches(f[3], '{SQL_DECIMAL}'), false))
"""

TRADE_REJECTS_BY_REASON_SQL = rf"""
WITH l AS (SELECT file_name, value FROM trade_lines UNION ALL SELECT file_name, value FROM desk_trade_lines),
t AS (SELECT *, string_split(value, ' ') AS f FROM l)
SELECT file_name, value,
       CASE WHEN len(f) < 3 OR '' IN (f[1], f[2], f[3]) THEN 'field count'
            WHEN NOT regexp_matches(f[1], '{SQL_EPOCH_MS}') THEN 'time' ELSE 'amount' END AS reason
FROM t
WHERE NOT (len(f) >= 3 AND coalesce(regexp_matches(f[1], '{SQL_EPOCH_MS}'), false)
           AND coalesce(regexp_matches(f[3], '{SQL_DECIMAL}'), false))
"""

TRADES_WITH_QUOTE_SQL = rf"""
WITH t AS (SELECT string_split(value, ' ') AS f FROM trade_lines),
q AS (SELECT id, "timeStamp", max(price) AS price FROM ({QUOTE_PARSE_SQL}) GROUP BY ALL),
v AS (
  SELECT make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS "eventTime", f[2] AS symbol,
         TRY_CAST(regexp_extract(f[3], '{SQL_NUMBER}', 0) AS DOUBLE) AS value
  FROM t WHERE len(f) >= 3 AND regexp_matches(f[1], '{SQL_EPOCH_MS}') AND regexp_matches(f[3], '{SQL_DECIMAL}')
)
SELECT v.*, q.price, q."timeStamp" AS "quoteTime"
FROM v ASOF LEFT JOIN q ON v.symbol = q.id AND v."eventTime" >= q."timeStamp"
"""

TICK_PRICE_BARS_SQL = rf"""
WITH w AS (SELECT *, time_bucket(INTERVAL 10 SECONDS, "time", TIMESTAMP '1970-01-01') AS window_start FROM ({TICK_PARSE_SQL}))
SELECT symbol, window_start, window_start + INTERVAL 10 SECONDS AS window_end,
       first(value ORDER BY "time", value) AS open, max(value) AS high, min(value) AS low,
       last(value ORDER BY "time", value) AS close, count(*) AS ticks
FROM w GROUP BY symbol, window_start
"""

FEED_INTAKE_AUDIT_SQL = rf"""
WITH l AS (
  SELECT 'quote_lines' AS feed, *, string_split(value, ',') AS f, f[3] AS t, f[2] AS n FROM quote_lines
  UNION ALL SELECT 'tick_lines', *, string_split(value, ',') AS f, f[1], f[3] FROM tick_lines
  UNION ALL SELECT 'trade_lines', *, string_split(value, ' ') AS f, f[1], f[3] FROM trade_lines
), v AS (
  SELECT *, len(f) >= 3 AND coalesce(regexp_matches(t, '{SQL_EPOCH_MS}'), false)
            AND coalesce(regexp_matches(n, '{SQL_DECIMAL}'), false) AS valid FROM l
), files AS (
  SELECT feed, file_name, min(arrived_at) AS landed, count(*) FILTER (valid) AS accepted,
         count(*) FILTER (NOT valid) AS rejected, list(value ORDER BY line_no) AS lines
  FROM v GROUP BY feed, file_name
)
SELECT a.feed, a.file_name, a.accepted, a.rejected, arg_min(b.file_name, b.landed) AS repeats
FROM files a LEFT JOIN files b ON a.feed = b.feed AND a.lines = b.lines AND b.landed < a.landed
GROUP BY ALL
"""

PURCHASE_AMOUNT_REJECTS_SQL = rf"""
WITH p AS (SELECT file_name, value, string_split(value, ',') AS f FROM purchase_csv WHERE line_no > 1)
SELECT file_name, value FROM p
WHERE NOT coalesce(regexp_matches(f[4], '{SQL_DECIMAL}'), false)
"""

PURCHASE_LINES_SQL = """
SELECT arrived_at, line_no, line_id, nullif(f[1], '') AS transaction, nullif(f[2], '') AS customer, nullif(f[3], '') AS item, f[4] AS paid
FROM (SELECT *, string_split(value, ',') AS f FROM {table} WHERE line_no > 1)
"""

ALSO_BOUGHT_SQL = f"""
WITH b AS (SELECT DISTINCT customer, item FROM ({PURCHASE_LINES_SQL.format(table="purchase_csv")}) WHERE customer IS NOT NULL AND item IS NOT NULL),
p AS (SELECT a.item AS "itemId", b.item AS other_item, count(*) AS customers FROM b AS a JOIN b USING (customer) WHERE a.item <> b.item GROUP BY ALL)
SELECT "itemId", row_number() OVER (PARTITION BY "itemId" ORDER BY customers DESC, other_item) AS place, other_item, customers
FROM p QUALIFY place <= 10
"""

_NEWEST_PURCHASES_SQL = """
SELECT last(customer ORDER BY arrived_at, line_no) AS customer, last(paid ORDER BY arrived_at, line_no) AS paid
FROM ({lines}) GROUP BY transaction, CASE WHEN transaction IS NULL THEN line_id END
"""

CUSTOMER_REVENUE_RANKING_SQL = rf"""
WITH p AS ({" UNION ALL ".join(_NEWEST_PURCHASES_SQL.format(lines=PURCHASE_LINES_SQL.format(table=t)) for t in ("purchase_csv", "till_csv"))}),
t AS (
  SELECT customer AS "customerId", round(sum(CAST(trim(paid) AS DECIMAL(28, 8))), 2)::DOUBLE AS total_paid FROM p
  WHERE regexp_matches(paid, '{SQL_DECIMAL}') AND customer IN (SELECT string_split(value, ',')[1] FROM buyer_csv WHERE line_no > 1)
  GROUP BY ALL
)
SELECT "customerId", total_paid, rank() OVER (ORDER BY total_paid DESC) AS place,
       sum(total_paid) OVER (ORDER BY total_paid DESC) / nullif(sum(total_paid) OVER (), 0) AS revenue_share
FROM t
"""

MARKET_EVENT_HISTORY_SQL = rf"""
WITH l AS (
  SELECT 'quote_lines' AS feed, *, string_split(value, ',') AS f, f[1] AS s, f[2] AS n, f[3] AS t FROM quote_lines
  UNION ALL SELECT 'tick_lines', *, string_split(value, ',') AS f, f[2], f[3], f[1] FROM tick_lines
  UNION ALL SELECT 'tick_csv', *, string_split(value, ',') AS f, f[2], f[3], f[1] FROM tick_csv
  UNION ALL SELECT 'trade_lines', *, string_split(value, ' ') AS f, f[2], f[3], f[1] FROM trade_lines
  UNION ALL SELECT 'desk_trade_lines', *, string_split(value, ' ') AS f, f[2], f[3], f[1] FROM desk_trade_lines
), files AS (SELECT feed, file_name, min(arrived_at) AS landed, md5(string_agg(value, chr(10) ORDER BY line_no)) AS lines FROM l GROUP BY ALL),
typed AS (
  SELECT *, CASE WHEN feed = 'tick_csv' THEN CASE WHEN length(t) = 19 THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END
                 WHEN regexp_matches(t, '{SQL_EPOCH_MS}') THEN make_timestamp(TRY_CAST(t AS BIGINT) * 1000) END AS "eventTime"
  FROM l WHERE len(f) >= 3 AND regexp_matches(n, '{SQL_DECIMAL}')
)
SELECT feed, nullif(upper(trim(s)), '') AS symbol, TRY_CAST(regexp_extract(n, '{SQL_NUMBER}', 0) AS DOUBLE) AS value, "eventTime"
FROM typed JOIN files AS a USING (feed, file_name)
WHERE "eventTime" IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM files AS b WHERE b.feed = a.feed AND b.lines = a.lines AND b.landed < a.landed)
"""

MARKET_INDEX_SQL = rf"""
WITH q AS (
  SELECT upper(trim(id)) AS id, "timeStamp" AS t, max(price) AS price FROM ({QUOTE_PARSE_SQL}) WHERE price > 0 GROUP BY ALL
), m AS (SELECT DISTINCT time_bucket(INTERVAL 1 MINUTE, t, TIMESTAMP '1970-01-01') AS "minute" FROM q),
base AS (SELECT id, arg_min(price, t) AS base, min(t) AS since FROM q GROUP BY id),
known AS (SELECT "minute", "minute" + INTERVAL 1 MINUTE - INTERVAL 1 MICROSECOND AS until, id, base FROM m JOIN base ON since < "minute" + INTERVAL 1 MINUTE)
SELECT "minute", count(*) AS instruments, 100 * avg(q.price / base) AS index_value
FROM known ASOF JOIN q ON known.id = q.id AND known.until >= q.t GROUP BY ALL
"""

STAFF_REPORTING_LINES_SQL = r"""
WITH RECURSIVE r AS (
  SELECT arrived_at, line_no, TRY_CAST(value AS JSON) AS j FROM employee_json WHERE json_valid(value)
), w AS (
  SELECT arrived_at, line_no, json_extract(j, '$.empId') AS e, json_extract(j, '$.manager.empId') AS m FROM r WHERE json_type(j) = 'OBJECT'
), p AS (
  SELECT CAST(e AS BIGINT) AS id, last(CASE WHEN json_type(m) IN ('BIGINT', 'UBIGINT') THEN CAST(m AS BIGINT) END ORDER BY arrived_at, line_no) AS manager
  FROM w WHERE json_type(e) IN ('BIGINT', 'UBIGINT') GROUP BY ALL
), up AS (
  SELECT id, manager AS above FROM p WHERE manager IS NOT NULL
  UNION SELECT up.id, p.manager FROM up JOIN p ON p.id = up.above WHERE p.manager IS NOT NULL
), heads AS (
  SELECT up.id, max(CASE WHEN p.manager IS NULL THEN above END) AS head, count(*) AS levels FROM up LEFT JOIN p ON p.id = up.above GROUP BY up.id
), teams AS (SELECT above AS id, count(*) AS n FROM up WHERE id <> above GROUP BY above)
SELECT p.id AS "empId", CASE WHEN manager IS NULL THEN p.id ELSE head END AS head_id,
       CASE WHEN manager IS NULL THEN 0 WHEN head IS NOT NULL THEN levels END AS levels, coalesce(n, 0) AS team_size
FROM p LEFT JOIN heads USING (id) LEFT JOIN teams USING (id)
"""

WORD_TOKENS_SQL = r"""
SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END) AS word
FROM word_lines
"""

WORD_TOKENS_WITH_ARRIVAL_SQL = r"""
SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END) AS word,
       timezone('UTC', arrived_at) AS "timestamp"
FROM word_lines
"""

# Job name -> the SQL that states its result.
SQL = {
    "quote_parse": QUOTE_PARSE_SQL,
    "quote_rejects": QUOTE_REJECTS_SQL,
    "quote_late_rows": QUOTE_LATE_ROWS_SQL,
    "tick_parse": TICK_PARSE_SQL,
    "ingested_tick_parse": INGESTED_TICK_PARSE_SQL,
    "tick_csv_late_rows": TICK_CSV_LATE_ROWS_SQL,
    "trade_rejects": TRADE_REJECTS_SQL,
    "trade_rejects_by_reason": TRADE_REJECTS_BY_REASON_SQL,
    "trades_with_quote": TRADES_WITH_QUOTE_SQL,
    "tick_price_bars": TICK_PRICE_BARS_SQL,
    "feed_intake_audit": FEED_INTAKE_AUDIT_SQL,
    "purchase_amount_rejects": PURCHASE_AMOUNT_REJECTS_SQL,
    "also_bought": ALSO_BOUGHT_SQL,
    "customer_revenue_ranking": CUSTOMER_REVENUE_RANKING_SQL,
    "market_event_history": MARKET_EVENT_HISTORY_SQL,
    "market_index": MARKET_INDEX_SQL,
    "staff_reporting_lines": STAFF_REPORTING_LINES_SQL,
    "word_tokens": WORD_TOKENS_SQL,
    "word_tokens_with_arrival": WORD_TOKENS_WITH_ARRIVAL_SQL,
}
