"""Jobs over folders of input tables: staging, batch enrichment and reports."""
