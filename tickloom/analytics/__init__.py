"""DataFrame transformations that implement the analytics for each feed type."""
