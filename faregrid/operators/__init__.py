"""DataFrame-to-DataFrame steps: staging, marts, allocation, audit, ingestion, quality."""
