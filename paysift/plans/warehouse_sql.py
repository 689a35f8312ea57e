"""Reference SQL (DuckDB dialect) for the warehouse reports, used to test the Spark plans.

Each constant states what one report returns, over views named like the input
tables (bronze_events, dim_bank).  SILVER_SQL restates Silver's rules; money uses
integer cents and half-up integer division, as the Spark operators do.
"""

# Silver from Bronze: usable rows, the least copy per transaction_id, derived columns.
SILVER_SQL = r"""
WITH usable AS (
  SELECT * FROM bronze_events
  WHERE transaction_id IS NOT NULL AND sender_bank_code IS NOT NULL AND "timestamp" IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount <= 200000
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
    "timestamp", "year", "month", "day", amount, status NULLS FIRST,
    sender_bank_code NULLS FIRST, sender_upi_id NULLS FIRST, merchant_upi_id NULLS FIRST,
    merchant_category_code NULLS FIRST, currency NULLS FIRST, upi_app NULLS FIRST,
    merchant_category_name NULLS FIRST, merchant_tier NULLS FIRST, city NULLS FIRST,
    device_type NULLS FIRST, is_fraud NULLS FIRST, sender_bank_name NULLS FIRST,
    failure_reason NULLS FIRST, original_index NULLS FIRST, fraud_score NULLS FIRST,
    data_source NULLS FIRST) AS rn
  FROM usable
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:?\d{2})$') THEN "timestamp"
                            ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ) END AS _ts
  FROM ranked WHERE rn = 1
), dated AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}') OR _ts IS NOT NULL
         THEN try_cast(substr("timestamp", 1, 10) AS DATE) END AS transaction_date
  FROM parsed
)
SELECT * EXCLUDE (rn, _ts),
  CASE WHEN contains("timestamp", 'T') THEN CAST(hour(_ts AT TIME ZONE 'UTC') AS INTEGER) ELSE 12 END AS transaction_hour,
  COALESCE(amount > 10000, false) AS is_high_value,
  CASE WHEN amount <= 100 THEN 'micro' WHEN amount <= 500 THEN 'small' WHEN amount <= 2000 THEN 'medium'
       WHEN amount <= 10000 THEN 'large' ELSE 'high_value' END AS amount_bucket,
  CASE WHEN fraud_score > 5 THEN 'high_risk' WHEN fraud_score > 2 THEN 'medium_risk' ELSE 'low_risk' END
    AS data_quality_flag,
  CAST(year(transaction_date) AS INTEGER) AS partition_year,
  CAST(month(transaction_date) AS INTEGER) AS partition_month,
  sender_bank_code AS partition_bank,
  CAST(round(amount * 100) AS BIGINT) AS cents
FROM dated
"""


def _with_silver(body: str) -> str:
    return f"WITH silver AS ({SILVER_SQL})\n{body}"


def _half_up(num: str, den: str) -> str:
    return f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) " \
           f"ELSE -((2 * (-({num})) + ({den})) // (2 * ({den}))) END)"


PLATFORM_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud,
       CAST(COALESCE(sum(CASE WHEN NOT isnan(amount) THEN CAST(round(amount * 100) AS HUGEINT) END), 0)
            AS DOUBLE) / 100 AS total_gmv
FROM bronze_events
"""

FRAUD_RATE_BY_BANK_SQL = _with_silver(f"""
SELECT sender_bank_code, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_transactions,
       {_half_up("100000 * count(*) FILTER (WHERE is_fraud)", "count(*)")} / 1000.0 AS fraud_rate_pct
FROM silver GROUP BY sender_bank_code
""")

TOP_CATEGORIES_BY_GMV_SQL = _with_silver("""
SELECT CAST(row_number() OVER (ORDER BY sum(cents) DESC, merchant_category_name) AS INTEGER) AS rank,
       merchant_category_name, sum(cents) / 100.0 AS total_gmv_inr, CAST(count(*) AS BIGINT) AS transactions
FROM silver WHERE merchant_category_name IS NOT NULL
GROUP BY merchant_category_name
QUALIFY rank <= 10
""")

APP_MARKET_SHARE_SQL = _with_silver(f"""
SELECT upi_app, CAST(count(*) AS BIGINT) AS transactions, sum(cents) / 100.0 AS total_value_inr,
       {_half_up("10000 * count(*)", "(SELECT count(*) FROM silver)")} / 100.0 AS share_pct
FROM silver GROUP BY upi_app
""")

VOLUME_BY_CITY_SQL = _with_silver("""
SELECT city, CAST(count(*) AS BIGINT) AS transactions, sum(cents) / 100.0 AS total_value_inr
FROM silver GROUP BY city
""")

MONTHLY_TREND_SQL = _with_silver("""
SELECT partition_year, partition_month, CAST(count(*) AS BIGINT) AS transactions,
       sum(cents) / 100.0 AS total_value_inr, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_transactions
FROM silver GROUP BY partition_year, partition_month
""")

DAILY_VOLUME_SQL = _with_silver("""
SELECT transaction_date, CAST(count(*) AS BIGINT) AS transactions, sum(cents) / 100.0 AS total_value_inr,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_transactions,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_transactions
FROM silver GROUP BY transaction_date
""")

HOURLY_PROFILE_SQL = _with_silver(f"""
SELECT transaction_hour, CAST(count(*) AS BIGINT) AS transactions, sum(cents) / 100.0 AS total_value_inr,
       {_half_up("sum(cents)", "count(*)")} / 100.0 AS avg_amount,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_transactions
FROM silver GROUP BY transaction_hour
""")

RISK_BAND_SUMMARY_SQL = _with_silver(f"""
SELECT data_quality_flag, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_transactions,
       CASE WHEN count(fraud_score) > 0 THEN
         {_half_up("sum(CAST(round(fraud_score * 10000) AS BIGINT))", "count(fraud_score)")} / 10000.0 END
         AS avg_fraud_score,
       sum(cents) / 100.0 AS total_value_inr
FROM silver GROUP BY data_quality_flag
""")

FAILURE_REASON_BREAKDOWN_SQL = _with_silver("""
SELECT sender_bank_code, failure_reason, CAST(count(*) AS BIGINT) AS failures, sum(cents) / 100.0 AS total_value_inr
FROM silver WHERE status = 'failed' GROUP BY sender_bank_code, failure_reason
""")

TOP_MERCHANTS_BY_VALUE_SQL = _with_silver(f"""
SELECT CAST(row_number() OVER (ORDER BY sum(cents) DESC, merchant_upi_id) AS INTEGER) AS rank,
       merchant_upi_id, CAST(count(*) AS BIGINT) AS transactions, sum(cents) / 100.0 AS total_value_inr,
       {_half_up("10000 * sum(cents)", "(SELECT sum(cents) FROM silver)")} / 100.0 AS share_pct
FROM silver WHERE merchant_upi_id IS NOT NULL
GROUP BY merchant_upi_id
QUALIFY rank <= 10
""")

SILVER_PARTITION_SIZES_SQL = _with_silver(f"""
SELECT partition_year, partition_month, partition_bank, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_rows,
       {_half_up("100000 * count(*)", "(SELECT count(*) FROM silver)")} / 1000.0 AS share_pct
FROM silver GROUP BY partition_year, partition_month, partition_bank
""")

FRAUD_ONLY_SQL = _with_silver("""
SELECT transaction_id, amount, fraud_score, data_quality_flag, city, upi_app FROM silver WHERE is_fraud
""")

KNOWN_BANKS_ONLY_SQL = _with_silver("""
SELECT transaction_id, sender_bank_code, amount FROM silver
WHERE sender_bank_code IN (SELECT bank_code FROM dim_bank)
""")

ENRICH_BANK_SQL = _with_silver("""
SELECT s.transaction_id, s.sender_bank_code, COALESCE(s.sender_bank_name, b.bank_name) AS sender_bank_name,
       b.bank_code IS NOT NULL AS matched
FROM silver s LEFT JOIN dim_bank b ON s.sender_bank_code = b.bank_code
""")

SILVER_QUALITY_FILTER_SQL = """
SELECT * FROM bronze_events
WHERE transaction_id IS NOT NULL AND sender_bank_code IS NOT NULL AND "timestamp" IS NOT NULL
  AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount <= 200000
"""

SILVER_REJECTS_SQL = """
SELECT transaction_id, "timestamp", sender_bank_code, amount, "year", "month", "day",
  CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
       WHEN amount IS NULL THEN 'missing_amount'
       WHEN isnan(amount) OR amount <= 0 OR amount > 200000 THEN 'invalid_amount'
       WHEN sender_bank_code IS NULL THEN 'missing_bank'
       ELSE 'missing_timestamp' END AS reject_reason
FROM bronze_events
WHERE NOT (transaction_id IS NOT NULL AND sender_bank_code IS NOT NULL AND "timestamp" IS NOT NULL
  AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount <= 200000)
"""

UNKNOWN_BANK_REPORT_SQL = """
WITH accepted(code) AS (VALUES ('SBI'),('HDFC'),('ICICI'),('AXIS'),('KOTAK'),('PNB'),('BOB'),('CANARA'),
  ('UNION'),('IDBI'),('INDUSIND'),('YES'),('FEDERAL'),('IOBK'),('CENTRAL'),('BOI'),('UCO'),('PAYTM'),
  ('AIRTEL'),('JIOPMTS'),('FINO'),('NSDL'),('IDFC'),('BANDHAN'),('RBL'),('KARNATAKA'),('SARASWAT'),
  ('TJSB'),('ABHYUDAYA'),('APMC'))
SELECT sender_bank_code, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS distinct_transactions,
       (SELECT code FROM accepted WHERE code = upper(trim(sender_bank_code))) AS suggested_code
FROM bronze_events
WHERE sender_bank_code IS NULL OR sender_bank_code NOT IN (SELECT code FROM accepted)
GROUP BY sender_bank_code
"""

DEDUP_TRANSACTIONS_SQL = _with_silver("""
SELECT s.transaction_id, CAST(c.copies AS BIGINT) AS copies, s."timestamp", s.amount, s.status,
       s."year", s."month", s."day"
FROM silver s JOIN (
  SELECT transaction_id, count(*) AS copies FROM bronze_events
  WHERE transaction_id IS NOT NULL AND sender_bank_code IS NOT NULL AND "timestamp" IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount <= 200000
  GROUP BY transaction_id) c USING (transaction_id)
""")


DUPLICATE_TRANSACTIONS_REPORT_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (COALESCE("timestamp", '\x00'), COALESCE(sender_bank_code, '\x00'),
         COALESCE(sender_upi_id, '\x00'), COALESCE(merchant_upi_id, '\x00'),
         COALESCE(merchant_category_code, '\x00'), COALESCE(CAST(amount AS VARCHAR), '\x00'),
         COALESCE(currency, '\x00'), COALESCE(upi_app, '\x00'), COALESCE(status, '\x00'),
         COALESCE(merchant_category_name, '\x00'), COALESCE(merchant_tier, '\x00'), COALESCE(city, '\x00'),
         COALESCE(device_type, '\x00'), COALESCE(CAST(is_fraud AS VARCHAR), '\x00'),
         COALESCE(sender_bank_name, '\x00'), COALESCE(failure_reason, '\x00'),
         COALESCE(CAST(original_index AS VARCHAR), '\x00'), COALESCE(CAST(fraud_score AS VARCHAR), '\x00'),
         COALESCE(data_source, '\x00'), "year", "month", "day")) AS BIGINT) AS versions,
       CAST(count(DISTINCT ("year", "month", "day")) AS BIGINT) AS landing_days,
       COALESCE(min(amount) FILTER (WHERE NOT isnan(amount)) <> max(amount) FILTER (WHERE NOT isnan(amount)), false)
         AS amounts_differ
FROM bronze_events WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = r"""
WITH live AS (
  SELECT make_date("year", "month", "day") AS landing_date,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?')
         THEN CAST(try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:?\d{2})$') THEN "timestamp"
                                 ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE)
         END AS event_date
  FROM bronze_events WHERE data_source IS NULL
)
SELECT landing_date, CAST(count(*) AS BIGINT) AS live_rows,
       CAST(count(*) FILTER (WHERE event_date < landing_date) AS BIGINT) AS late_rows,
       CAST(COALESCE(max(landing_date - event_date) FILTER (WHERE event_date < landing_date), 0) AS INTEGER)
         AS max_days_late
FROM live GROUP BY landing_date
"""



# Gold tables without their run-time column (created_at), for tests.
GOLD_DAILY_GMV_SQL = _with_silver(f"""
SELECT merchant_category_name, partition_year, partition_month, CAST(count(*) AS BIGINT) AS total_transactions,
  sum(cents) / 100.0 AS total_gmv_inr, {_half_up("sum(cents)", "count(*)")} / 100.0 AS avg_transaction_amount,
  CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
  COALESCE(sum(cents) FILTER (WHERE is_fraud), 0) / 100.0 AS fraud_amount_inr, 'daily_gmv' AS metric_type
FROM silver GROUP BY merchant_category_name, partition_year, partition_month
""")

GOLD_BANK_PERFORMANCE_SQL = _with_silver(f"""
SELECT sender_bank_code, partition_year, partition_month, CAST(count(*) AS BIGINT) AS total_transactions,
  sum(cents) / 100.0 AS total_volume_inr, {_half_up("sum(cents)", "count(*)")} / 100.0 AS avg_amount,
  CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_count,
  {_half_up("100000 * count(*) FILTER (WHERE status = 'failed')", "count(*)")} / 1000.0 AS failure_rate_pct,
  CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
  {_half_up("100000 * count(*) FILTER (WHERE is_fraud)", "count(*)")} / 1000.0 AS fraud_rate_pct,
  'bank_performance' AS metric_type
FROM silver GROUP BY sender_bank_code, partition_year, partition_month
""")

GOLD_FRAUD_SUMMARY_SQL = _with_silver(f"""
SELECT city, merchant_category_name, upi_app, CAST(count(*) AS BIGINT) AS fraud_count,
  sum(cents) / 100.0 AS total_fraud_amount_inr, {_half_up("sum(cents)", "count(*)")} / 100.0 AS avg_fraud_amount,
  CASE WHEN count(fraud_score) > 0 THEN
    {_half_up("sum(CAST(round(fraud_score * 10000) AS BIGINT))", "count(fraud_score)")} / 10000.0 END
    AS avg_fraud_score,
  'fraud_summary' AS metric_type
FROM silver WHERE is_fraud GROUP BY city, merchant_category_name, upi_app
""")

GOLD_UPI_MARKET_SHARE_SQL = _with_silver(f"""
SELECT upi_app, partition_year, partition_month, CAST(count(*) AS BIGINT) AS total_transactions,
  sum(cents) / 100.0 AS total_value_inr, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
  CASE WHEN count(fraud_score) > 0 THEN
    {_half_up("sum(CAST(round(fraud_score * 10000) AS BIGINT))", "count(fraud_score)")} / 10000.0 END
    AS avg_fraud_score,
  CAST(count(DISTINCT sender_upi_id) AS BIGINT) AS unique_senders, 'upi_market_share' AS metric_type
FROM silver GROUP BY upi_app, partition_year, partition_month
""")

GOLD_AMOUNT_DISTRIBUTION_SQL = _with_silver(f"""
SELECT amount_bucket, merchant_category_name, partition_month, CAST(count(*) AS BIGINT) AS transaction_count,
  sum(cents) / 100.0 AS total_amount_inr, {_half_up("sum(cents)", "count(*)")} / 100.0 AS avg_amount,
  CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
  CASE WHEN count(fraud_score) > 0 THEN
    {_half_up("sum(CAST(round(fraud_score * 10000) AS BIGINT))", "count(fraud_score)")} / 10000.0 END
    AS avg_fraud_score,
  'amount_distribution' AS metric_type
FROM silver GROUP BY amount_bucket, merchant_category_name, partition_month
""")


CONFLICTING_COPIES_REPORT_SQL = _with_silver("""
, usable AS (
  SELECT transaction_id, amount, status FROM bronze_events
  WHERE transaction_id IS NOT NULL AND sender_bank_code IS NOT NULL AND "timestamp" IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount <= 200000
)
SELECT u.transaction_id, s.amount AS kept_amount, s.status AS kept_status, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(*) FILTER (WHERE u.amount IS DISTINCT FROM s.amount) AS BIGINT) AS amount_conflicts,
       CAST(count(*) FILTER (WHERE u.status IS DISTINCT FROM s.status) AS BIGINT) AS status_conflicts
FROM usable u JOIN silver s USING (transaction_id)
GROUP BY u.transaction_id, s.amount, s.status
HAVING count(*) FILTER (WHERE u.amount IS DISTINCT FROM s.amount) > 0
    OR count(*) FILTER (WHERE u.status IS DISTINCT FROM s.status) > 0
""")


ENRICH_MERCHANT_SQL = _with_silver("""
SELECT s.transaction_id, s.merchant_category_code,
       COALESCE(s.merchant_category_name, m.category_name) AS merchant_category_name,
       COALESCE(s.merchant_tier, m.merchant_tier) AS merchant_tier, m.mcc_code IS NOT NULL AS matched
FROM silver s LEFT JOIN dim_merchant m ON s.merchant_category_code = m.mcc_code
""")

APP_LEADERBOARD_SQL = _with_silver("""
SELECT upi_app, CAST(count(*) AS BIGINT) AS total_transactions, sum(cents) / 100.0 AS total_value_inr,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count
FROM silver GROUP BY upi_app, partition_year, partition_month
ORDER BY total_transactions DESC
""")

BANK_FAILURE_RANKING_SQL = _with_silver(f"""
, bp AS (
  SELECT sender_bank_code, partition_year, partition_month, count(*) AS n,
         count(*) FILTER (WHERE status = 'failed') AS fails
  FROM silver GROUP BY sender_bank_code, partition_year, partition_month
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY partition_year, partition_month
                               ORDER BY fails * 1.0 / n DESC, fails DESC, sender_bank_code) AS rnk
  FROM bp WHERE sender_bank_code IS NOT NULL AND partition_year IS NOT NULL AND partition_month IS NOT NULL
)
SELECT r.partition_year, r.partition_month, CAST(r.rnk AS INTEGER) AS rank, r.sender_bank_code, b.bank_name,
       {_half_up("100000 * r.fails", "r.n")} / 1000.0 AS failure_rate_pct,
       CAST(r.fails AS BIGINT) AS failed_count, CAST(r.n AS BIGINT) AS total_transactions
FROM ranked r LEFT JOIN dim_bank b ON r.sender_bank_code = b.bank_code
WHERE r.rnk <= 5
""")


_GOLD_ROW_COUNTS = """
  SELECT 'daily_gmv' AS metric_type, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT DISTINCT merchant_category_name, partition_year, partition_month FROM silver)
  UNION ALL SELECT 'bank_performance', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT sender_bank_code, partition_year, partition_month FROM silver)
  UNION ALL SELECT 'fraud_summary', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT city, merchant_category_name, upi_app FROM silver WHERE is_fraud)
  UNION ALL SELECT 'upi_market_share', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT upi_app, partition_year, partition_month FROM silver)
  UNION ALL SELECT 'amount_distribution', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT amount_bucket, merchant_category_name, partition_month FROM silver)
"""

SILVER_TO_GOLD_SQL = _with_silver(_GOLD_ROW_COUNTS)

LAYER_COUNTS_SQL = _with_silver(f"""
, gold AS ({_GOLD_ROW_COUNTS})
SELECT 'bronze' AS layer, 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(NULL AS BIGINT) AS fraud_count FROM bronze_events
UNION ALL
SELECT 'silver', 'transactions', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) FROM silver
UNION ALL
SELECT 'gold', metric_type, row_count, CAST(NULL AS BIGINT) FROM gold
""")

REGISTER_CATALOG_SQL = _with_silver(f"""
, gold AS ({_GOLD_ROW_COUNTS})
SELECT 'bronze' AS database, 'transactions' AS table_name, ['year', 'month', 'day'] AS partition_columns,
       CAST(count(*) AS BIGINT) AS row_count FROM bronze_events
UNION ALL
SELECT 'silver', 'transactions', ['partition_year', 'partition_month', 'partition_bank'],
       CAST(count(*) AS BIGINT) FROM silver
UNION ALL
SELECT 'gold', metric_type, CAST([] AS VARCHAR[]), row_count FROM gold
""")

VELOCITY_COUNT_SQL = _with_silver(r"""
, ev AS (
  SELECT transaction_id, sender_upi_id,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:?\d{2})$') THEN "timestamp"
                            ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ) END AS et
  FROM silver
), counted AS (
  SELECT transaction_id, sender_upi_id, et,
    count(*) OVER (PARTITION BY sender_upi_id ORDER BY et
                   RANGE BETWEEN INTERVAL 299999999 MICROSECONDS PRECEDING AND CURRENT ROW)
    - count(*) OVER (PARTITION BY sender_upi_id, et)
    + count(*) OVER (PARTITION BY sender_upi_id, et ORDER BY transaction_id
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc
  FROM ev WHERE et IS NOT NULL AND sender_upi_id IS NOT NULL
)
SELECT e.transaction_id, e.sender_upi_id, CAST(e.et AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_time,
       CAST(c.vc AS BIGINT) AS velocity_count, c.vc >= 5 AS flagged
FROM ev e LEFT JOIN counted c USING (transaction_id)
""")

SENDER_BURST_LEADERS_SQL = VELOCITY_COUNT_SQL.replace(
    "SELECT e.transaction_id, e.sender_upi_id, CAST(e.et AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_time,\n"
    "       CAST(c.vc AS BIGINT) AS velocity_count, c.vc >= 5 AS flagged\n"
    "FROM ev e LEFT JOIN counted c USING (transaction_id)\n",
    "SELECT CAST(row_number() OVER (ORDER BY max(vc) DESC, count(*) FILTER (WHERE vc >= 5) DESC,\n"
    "                              sender_upi_id) AS INTEGER) AS rank,\n"
    "       sender_upi_id, CAST(max(vc) AS BIGINT) AS max_velocity,\n"
    "       CAST(count(*) FILTER (WHERE vc >= 5) AS BIGINT) AS flagged_transactions,\n"
    "       CAST(count(*) AS BIGINT) AS transactions\n"
    "FROM counted GROUP BY sender_upi_id QUALIFY rank <= 20\n")

BANK_SETTLEMENT_SQL = _with_silver("""
SELECT day AS settlement_date, bank AS bank_code, CAST(sum(paid) AS DOUBLE) / 100 AS paid_inr,
       CAST(sum(received) AS DOUBLE) / 100 AS received_inr, CAST(sum(received) - sum(paid) AS DOUBLE) / 100 AS net_inr
FROM (
  SELECT s.transaction_date AS day, b.bank_code AS bank, CAST(round(s.amount * 100) AS HUGEINT) AS paid, 0 AS received
  FROM silver s LEFT JOIN dim_bank b ON s.sender_bank_code = b.bank_code
  WHERE s.status = 'success' AND s.currency = 'INR'
  UNION ALL
  SELECT s.transaction_date, h.bank_code, 0, CAST(round(s.amount * 100) AS HUGEINT)
  FROM silver s LEFT JOIN (SELECT upi_handle, min(bank_code) AS bank_code FROM dim_bank GROUP BY 1) h
    ON contains(s.merchant_upi_id, '@') AND h.upi_handle = '@' || split_part(s.merchant_upi_id, '@', -1)
  WHERE s.status = 'success' AND s.currency = 'INR')
GROUP BY 1, 2
""")
