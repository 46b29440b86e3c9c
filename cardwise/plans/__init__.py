"""Jobs: load, materialize and read the warehouse, and the named queries over it."""
