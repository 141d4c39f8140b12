"""DataFrame operators: cleaning, reports, ranking, retention, RFM, outages, campaigns."""
