"""DataFrame-to-DataFrame operators; no I/O, so batch and streaming jobs share them."""
