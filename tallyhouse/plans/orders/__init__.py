"""Trade order pipeline: mask, clean, validate and store raw orders, and report on them."""
