"""Prediction and segmentation models trained on the mart's data.

Predictive models train on data from before a cutoff date and return predictions for the period
after it alongside the actual outcomes, so every run is also a backtest.
"""

from datetime import date

DEFAULT_CUTOFF = date(2018, 11, 1)
