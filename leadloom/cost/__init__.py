"""Warehouse query cost attribution, regression gates and forecasting."""
