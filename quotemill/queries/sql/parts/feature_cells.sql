-- One row per bar and numeric column or dummy of the feature table, nulls included, with both targets.
WITH features AS MATERIALIZED (
    SELECT *, CASE WHEN volume > 0 THEN ln(volume) END AS ln_volume,
           growth_future_30d AS target_growth, is_positive_growth_30d_future::DOUBLE AS target_label,
           ['month_' || monthname(date), 'weekday_' || weekday, 'ticker_' || ticker] AS levels
    FROM ${feature_table}
), numbers AS (
    SELECT COLUMNS(* EXCLUDE (ticker, date, quarter, year, levels))::DOUBLE FROM features
), dummies AS (
    SELECT target_growth, target_label, levels,
           unnest((SELECT list(DISTINCT name) FROM (SELECT unnest(levels) AS name FROM features))) AS column_name
    FROM features
)
SELECT column_name, value, target_growth, target_label
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (target_growth, target_label))))
UNION ALL
SELECT column_name, list_contains(levels, column_name)::INT::DOUBLE, target_growth, target_label FROM dummies
