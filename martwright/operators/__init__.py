"""Table-agnostic DataFrame transformations, compatible with `DataFrame.transform`."""
