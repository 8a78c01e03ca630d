"""Score texts with a language model trained on the corpus itself."""
