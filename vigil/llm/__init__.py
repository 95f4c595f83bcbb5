"""Text-corpus operators: cleaning, deduplication, labelling, mixing and encoding."""
