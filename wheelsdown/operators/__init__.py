"""DataFrame transformations for cleaning, profiling and exploring flight records."""
