"""DataFrame-to-DataFrame operators: dimensions, staging, time series, matching, reports."""
