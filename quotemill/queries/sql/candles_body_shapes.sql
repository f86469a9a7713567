SELECT ticker, date,
       if(b > ab AND us < tiny AND ls < tiny, signal, 0) AS cdlmarubozu,
       if(b > ab AND (w AND ls < tiny OR NOT w AND us < tiny), signal, 0) AS cdlbelthold,
       if(b > ab AND (w AND us < tiny OR NOT w AND ls < tiny), signal, 0) AS cdlclosingmarubozu,
       if(b > ab AND us < ss AND ls < ss, signal, 0) AS cdllongline,
       if(b < ab AND us < ss AND ls < ss, signal, 0) AS cdlshortline,
       if(b < ab AND us > b AND ls > b, signal, 0) AS cdlspinningtop,
       if(b < ab AND us > 2 * b AND ls > 2 * b, signal, 0) AS cdlhighwave
FROM (SELECT ticker, date, k0.*, if(n >= 10, 100 * k0.s, 0) AS signal FROM ${candle_frames})
