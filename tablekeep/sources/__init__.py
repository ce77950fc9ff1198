"""Source readers, file ingestion, and table storage in layered schemas."""
