"""Storage access for the watched directory, data layers, warehouse and input tables."""
