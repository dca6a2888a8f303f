"""Reports on orders, customers and shop events, implemented as DataFrame transformations."""
