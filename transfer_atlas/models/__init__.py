"""Models and utilities for transfer forecasting, segmentation and anomaly detection."""
