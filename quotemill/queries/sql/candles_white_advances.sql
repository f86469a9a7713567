SELECT ticker, date,
       if(steady AND k2.us < k2.tiny AND k1.us < k1.tiny AND k0.us < k0.tiny
          AND k1.b > k2.b - k2.far AND k0.b > k1.b - k1.far AND k0.b > k0.ab, 100, 0) AS cdl3whitesoldiers,
       if(rising AND k2.b > k2.ab AND k1.b > k1.ab AND k1.us < k1.tiny AND k0.b < k0.ab
          AND k0.o >= k1.c - k0.b - k1.near, -100, 0) AS cdlstalledpattern,
       if(steady AND k2.b > k2.ab AND k2.us < k2.ss AND (
              k1.b < k2.b - k2.far AND k0.b < k1.b + k1.near
              OR k0.b < k1.b - k1.far
              OR k0.b < k1.b AND k1.b < k2.b AND (k0.us > k0.ss OR k1.us > k1.ss)
              OR k0.b < k1.b AND k0.us > k0.b), -100, 0) AS cdladvancedblock
FROM (
    SELECT *, n >= 12 AND k2.w AND k1.w AND k0.w AND k2.c < k1.c AND k1.c < k0.c
                  AND k2.o < k1.o AND k1.o <= k2.c + k2.near AS rising,
              rising AND k1.o < k0.o AND k0.o <= k1.c + k1.near AS steady
    FROM ${candle_frames}
)
