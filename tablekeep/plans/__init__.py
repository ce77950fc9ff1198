"""Idempotent end-to-end pipelines that read sources, apply operators and write tables."""
