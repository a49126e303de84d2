"""Whole jobs: ingest, enrich, transform, quality, publish and the workflows
that chain them."""
