"""The named jobs: feature tables, reports, data-quality checks and models."""
