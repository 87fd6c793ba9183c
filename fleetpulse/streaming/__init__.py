"""Structured Streaming jobs: incremental vCPU results and host sample ingestion."""
