"""Text corpus preparation for language models: extraction, filtering, deduplication, scoring and tokenization."""
