"""Reading and writing tables: schemas and loaders, event logs, text and
table sinks, cached scopes, the keyed state table and published results."""
