WITH observed AS (
    SELECT DISTINCT series_id, date, CASE WHEN isfinite(value) THEN value END AS value
    FROM macro_obs
    WHERE date >= DATE '2000-01-01'
), series AS (
    SELECT *, value / nullif(lag(value, 1) OVER w, 0) - 1 AS change1,
              value / nullif(lag(value, 4) OVER w, 0) - 1 AS change4,
              value / nullif(lag(value, 12) OVER w, 0) - 1 AS change12
    FROM observed
    WINDOW w AS (PARTITION BY series_id ORDER BY date)
), calendar AS (
    SELECT date, value, date_trunc('quarter', date)::DATE AS quarter, date_trunc('month', date)::DATE AS month
    FROM series
    WHERE series_id = 'DGS1'
)
SELECT d.date, d.quarter, d.month,
       last_value(d.value IGNORE NULLS) OVER w AS dgs1,
       last_value(five.value IGNORE NULLS) OVER w AS dgs5,
       last_value(ten.value IGNORE NULLS) OVER w AS dgs10,
       last_value(fed.value IGNORE NULLS) OVER w AS fedfunds,
       gdp.change4 AS gdppot_us_yoy,
       gdp.change1 AS gdppot_us_qoq,
       last_value(cpi.change12 IGNORE NULLS) OVER w AS cpi_core_yoy,
       last_value(cpi.change1 IGNORE NULLS) OVER w AS cpi_core_mom
FROM calendar d
LEFT JOIN series five ON five.series_id = 'DGS5' AND five.date = d.date
LEFT JOIN series ten ON ten.series_id = 'DGS10' AND ten.date = d.date
LEFT JOIN series fed ON fed.series_id = 'FEDFUNDS' AND fed.date = d.month
LEFT JOIN series cpi ON cpi.series_id = 'CPILFESL' AND cpi.date = d.month
LEFT JOIN series gdp ON gdp.series_id = 'GDPPOT' AND gdp.date = d.quarter
WINDOW w AS (ORDER BY d.date)
