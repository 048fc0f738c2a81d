"""Propensity, treatment effect, segmentation and volume forecasting models trained on events."""
