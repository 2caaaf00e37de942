"""Statistical models, each fitted on aggregates that Spark computes over all trips."""
