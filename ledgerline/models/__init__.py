"""Statistical models for late-arriving data estimation, GMV forecasting and anomaly detection."""
