"""Sources and sinks: the landing zone, envelopes, raw pages, CSV and versioned tables."""
