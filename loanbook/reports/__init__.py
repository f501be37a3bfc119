"""Portfolio reports built on the models: delinquency ageing, cohorts, cash flows, losses and backtests."""
