"""DataFrame-to-DataFrame transformations that neither read inputs nor write tables."""
