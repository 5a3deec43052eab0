"""Jobs of (spark, data folder) that compose the operators into the forecasting flows."""
