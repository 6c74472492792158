"""DataFrame operators: versions, reports, scans, sketches and models."""
