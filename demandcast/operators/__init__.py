"""DataFrame-to-DataFrame operators: history, models, fit, forecasts, evaluation, tracking."""
