SELECT ticker, date, phase AS ht_dcphase, sine AS ht_sine_sine, leadsine AS ht_sine_leadsine
FROM ${numbered_bars}
LEFT JOIN (SELECT * FROM ${cycle_phases} WHERE i >= 63) USING (ticker, i)
