"""Model definitions and the warehouse that stores, refreshes and serves them."""
