"""Reading inputs with fixed schemas and publishing model snapshots."""
