"""Estimation: sketches, sampling, calibration, distribution fitting, forecasting and scoring."""
