"""Core model logic, implemented as DataFrame transformations with no I/O."""
