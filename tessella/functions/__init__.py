"""Column-level functions: IEEE element-wise math, array reductions and layers."""
