"""Movie rating jobs, from raw file ingestion to tuned recommenders."""
