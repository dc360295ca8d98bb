"""Training-data preparation: extraction, filtering, de-duplication, tokens and packing."""
