"""Text operators for preparing training corpora: filtering, deduplication, mixing, tokenising."""
