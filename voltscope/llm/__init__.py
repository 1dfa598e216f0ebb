"""Training-data preparation for language models: filtering, deduplication, mixing, tokenising and archiving text at scale."""
