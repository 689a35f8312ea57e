"""Reference SQL (DuckDB dialect) for the card-history and reference-table queries, used in tests."""

# Profile of the card history before loading.
SOURCE_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE "Class" = 1) AS BIGINT) AS fraud_rows,
       ((2 * 100000 * count(*) FILTER (WHERE "Class" = 1) + count(*)) // (2 * count(*))) / 1000.0 AS fraud_pct,
       CAST(ceil(count(*) / 10000.0) AS BIGINT) AS chunks
FROM card_history
"""

# Both reference tables as one lookup list.
SCAN_DIMENSIONS_SQL = """
SELECT 'bank' AS dimension, bank_code AS code, bank_name AS name, upi_handle AS detail FROM dim_bank
UNION ALL
SELECT 'merchant', mcc_code, category_name, merchant_tier FROM dim_merchant
"""
