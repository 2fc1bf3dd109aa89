"""Text-corpus jobs: cleaning, language, quality, duplicates, tokens and packing."""
