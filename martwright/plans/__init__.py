"""Jobs that run across all tables of a model: stage, conform, load, audit, purge and sample."""
