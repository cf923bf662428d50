"""The market feed: frames, messages, ticks and the models built on them."""
