"""Jobs that prepare typed, imported routes without storing them."""
