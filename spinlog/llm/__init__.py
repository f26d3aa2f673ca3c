"""Training-data operators: archives, de-duplication, tokenisation, search, mixing, language, extraction, privacy."""
