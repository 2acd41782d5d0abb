"""DataFrame-to-DataFrame analytics. No I/O, no collect, no session creation."""
