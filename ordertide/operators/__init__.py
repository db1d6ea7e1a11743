"""DataFrame -> DataFrame transformations.  Stateless ones serve batch and stream."""
