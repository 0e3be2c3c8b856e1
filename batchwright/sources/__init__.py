"""Readers: Parquet table folders, landing-folder discovery and CSV scans."""
