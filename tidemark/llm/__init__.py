"""Training-data operators: text cleaning, scoring, deduplication, formatting and packing."""
