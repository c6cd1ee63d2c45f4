"""Table access, declared schemas, CSV import and export, and the versioned keyed store."""
