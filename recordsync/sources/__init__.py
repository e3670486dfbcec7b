"""Record sources and storage: folders, tables, paginated results and the service."""
