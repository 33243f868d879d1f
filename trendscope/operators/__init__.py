"""DataFrame operators: ingest, reports, analytics, approximations, graphs, polls, places, models."""
