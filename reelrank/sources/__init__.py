"""Typed readers, versioned tables, the model store, landing and seeding."""
