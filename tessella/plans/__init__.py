"""Jobs over the stored tables: each reads its inputs from a data folder and
returns the result DataFrame (lazily, except where a job must materialize)."""
