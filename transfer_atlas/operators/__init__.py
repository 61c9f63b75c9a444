"""DataFrame-to-DataFrame transformations that do not handle storage paths or publish output."""
