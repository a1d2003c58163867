"""Models trained on the event log: predictions, forecasts, segments and effect estimates."""
