"""DataFrame-to-DataFrame building blocks, each parameterised by series keys."""
