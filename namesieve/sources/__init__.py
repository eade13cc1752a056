"""Reading and writing name tables: schemas, strict reads, exports, merges, work folders."""
