"""Forecasting, risk scoring and planning models trained on sales and fleet history."""
