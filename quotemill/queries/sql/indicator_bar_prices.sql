SELECT ticker, date,
       (open + high + low + close) / 4 AS avgprice,
       (high + low) / 2 AS medprice,
       (high + low + close) / 3 AS typprice,
       (high + low + 2 * close) / 4 AS wclprice,
       CASE WHEN high > low THEN (close - open) / (high - low)
            WHEN high <= low AND open IS NOT NULL THEN 0 END AS bop
FROM ${numbered_bars}
