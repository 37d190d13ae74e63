"""Reports implemented as DataFrame transformations."""
