"""Fitted models: regressions, forecasts, regimes and index weights."""
