"""DataFrame-to-DataFrame operators: cleaning, indicators, detectors, reports."""
