"""DataFrame transforms. Each processes any number of tenants at once while preserving tenant isolation."""
