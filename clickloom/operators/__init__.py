"""DataFrame-to-DataFrame transformations that do not reference input or output paths."""
