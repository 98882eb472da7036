"""Text corpus preprocessing for LLM training: filtering, deduplication, redaction, tokenization and packing."""
