"""Forecasting and scoring models, trained on data before a cutoff and evaluated on the rest."""
