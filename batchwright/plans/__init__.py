"""Whole jobs: curation, the validate-gate-publish batch job and reports."""
