SELECT * FROM ${portfolio_average}
