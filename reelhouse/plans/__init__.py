"""Layer plans of the warehouse: raw ingest, silver refresh, gold load,
analytics, and the pipelines that chain them."""
