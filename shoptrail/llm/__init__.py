"""Text preprocessing for language model training: filtering, deduplication, scoring and encoding."""
