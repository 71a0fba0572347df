"""Read, write and catalog data lake files."""
