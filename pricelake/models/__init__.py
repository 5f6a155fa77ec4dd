"""Fitted models. Spark prepares the inputs; per-task data is bounded by a series' date range."""
