"""Storage readers and writers for call files, tables, document buckets and exports."""
