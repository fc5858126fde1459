"""End-to-end jobs: loads, reports, analytics, layers, audit."""
