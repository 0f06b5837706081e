"""Distributed model training and inference for segmentation, risk scoring, ratings, recommendations and forecasting."""
