"""Jobs that modify the warehouse. Each step writes to a draft; ``nightly`` orchestrates them."""
