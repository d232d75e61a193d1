"""Forecasting, segmentation and scoring models built from sales lines."""
