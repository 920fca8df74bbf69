"""ML jobs on the silver tables: classification, calibration, clustering and forecasting."""
