"""Models trained on the speed time series: forecasting, imputation, clustering and incident detection."""
