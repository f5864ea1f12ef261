"""Readers and writers for file storage, CSV exports, SQL warehouses and feature tables."""
