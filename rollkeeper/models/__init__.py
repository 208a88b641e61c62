"""Scoring, forecasting and anomaly detection models for members and deliveries."""
