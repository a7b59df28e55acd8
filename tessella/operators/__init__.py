"""DataFrame-to-DataFrame operators on row-layout and cell-layout tensors."""
