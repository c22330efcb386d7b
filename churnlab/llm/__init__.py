"""Text and vector jobs for training-data corpora: near-duplicates, page text,
tokens, exact and approximate search, toxicity, quality, sharding, chat
formatting and source mixing.  Nothing else in the library depends on them."""
