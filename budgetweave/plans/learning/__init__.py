"""Model-based forecasts, suggestions and scores."""
