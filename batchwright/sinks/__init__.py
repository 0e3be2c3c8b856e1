"""Writers for published batches."""
