WITH ratios AS (
    SELECT symbol, date, quote_id,
           close / nullif(lag(close, 1) OVER w, 0) AS r1,
           close / nullif(lag(close, 3) OVER w, 0) AS r3,
           close / nullif(lag(close, 7) OVER w, 0) AS r7,
           close / nullif(lag(close, 30) OVER w, 0) AS r30,
           close / nullif(lag(close, 90) OVER w, 0) AS r90,
           close / nullif(lag(close, 365) OVER w, 0) AS r365
    FROM index_bars
    WHERE isfinite(close)
      AND symbol IN ('^GDAXI', '^GSPC', '^DJI', 'EPI', '^VIX', 'GC=F', 'CL=F', 'BZ=F', 'BTC-USD')
    WINDOW w AS (PARTITION BY symbol ORDER BY date, quote_id)
), wide AS (
    PIVOT (SELECT * FROM ratios WHERE date >= DATE '2000-01-01')
    ON symbol IN ('^GDAXI' AS growth_gdaxi, '^GSPC' AS growth_gspc, '^DJI' AS growth_dji, 'EPI' AS growth_epi,
                  '^VIX' AS growth_vix, 'GC=F' AS growth_gc_f, 'CL=F' AS growth_cl_f, 'BZ=F' AS growth_bz_f,
                  'BTC-USD' AS growth_btc_usd)
    USING arg_min(r1, quote_id) AS "1d", arg_min(r3, quote_id) AS "3d", arg_min(r7, quote_id) AS "7d",
          arg_min(r30, quote_id) AS "30d", arg_min(r90, quote_id) AS "90d", arg_min(r365, quote_id) AS "365d"
    GROUP BY date
)
SELECT date, coalesce(COLUMNS('^growth_.*'), 0) AS '\0' FROM wide
