SELECT ticker, date, sp AS ht_dcperiod, ia AS ht_phasor_inphase, qa AS ht_phasor_quadrature
FROM ${numbered_bars}
LEFT JOIN (SELECT * FROM ${cycle_measurements} WHERE first_bar = 12 AND i >= 32) USING (ticker, i)
