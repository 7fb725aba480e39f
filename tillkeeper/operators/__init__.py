"""DataFrame transformations. They write only to scratch tables."""
