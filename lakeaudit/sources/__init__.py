"""Reading sources: raw CSV scans, lineage, published loads, file manifests."""
